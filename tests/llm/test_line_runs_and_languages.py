"""Lines whose counts come together from several runs, and languages of very long words. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from tillcast.llm import jobs, language_id, line_dedup


def test_lines_at_the_limit_are_counted_across_all_runs(documents):
    rows = [(10 * group + i, f"own {group} {i}\nshared by {size} in group {group}") for group in range(0, 120, 3) for size in (9 + group % 3 + group // 3 % 3,) for i in range(size)]
    found = line_dedup.drop_frequent_lines(documents(rows), 1, 10).collect()
    for row in found:
        group_lines = [text for i, text in rows if i == row.doc_id]
        dropped = "shared by 9 " not in group_lines[0]
        assert (row.n_dropped, "shared" in row.kept_text) == (int(dropped), not dropped)
    assert len(found) == len(rows)
    assert not [t for t in documents([]).sparkSession.catalog.listTables() if t.name.startswith("line_run_")]


def test_long_words_of_several_languages_keep_a_finite_score(documents):
    words = {"en": ("the", "and", "with", "water"), "de": ("und", "der", "mit", "wasser"), "fr": ("et", "le", "avec", "maison")}
    draw = random.Random(1)
    rows = [(i, "".join(draw.choices(words[lang], k=40)), lang, "s") for i, lang in enumerate([*words] * 30)]
    model = language_id.fit_languages(documents(rows), language_id.read_vocabulary())
    run_on = {lang: "".join(draw.choices(own, k=500)) for lang, own in words.items()}
    asked = [" ".join([*run_on.values(), *[run_on[lang]] * 3]) for lang in words] + ["日本語" * 20_000]
    found = documents(list(enumerate(asked))).select("doc_id", language_id.language("text", model).alias("x")).collect()
    assert [row.x.lang for row in sorted(found)][:3] == [*words]
    assert all(0 <= row.x.score <= 1 for row in found)


def test_mixing_job_replaces_a_column_named_copy(spark, documents, tmp_path):
    documents([(i, "some text", "en", "s") for i in range(50)], extra="copy").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = jobs.mix_document_sources(spark, str(tmp_path))
    mixed.write.parquet(f"{tmp_path}/mixed")
    assert mixed.columns.count("copy") == 1 and mixed.where(F.col("copy") < 1).isEmpty()
