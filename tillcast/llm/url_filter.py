"""URL filter: listed hosts and paths first, then a small classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from the labelled addresses below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host and path). The longest rule that fits an address decides.
RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))

# Invented addresses of unwanted sites: gambling, adult, pills, fakes, loans, cracked software, link farms, trackers.
BLOCKED_URLS = """
casino-royal.example/en/1 best-casino.example/play www.online-casino.example/de/20 m.casino.example/ lucky-casino-bonus.example/en/
slots-casino.example/spins.html poker-stars-room.example/en/7 free-poker.example/table play-slots.example/free jackpot-win.example/en/55
big-win.example/fr/3 win-money.example/now bets.example/en/12 sports-bets.example/odds free-bets-today.example/es/4 bet-and-win.example/?page=2
betting-tips.example/en/99 www.bookmaker-bets.example/live roulette.example/spin lottery-win.example/en/8
adult.example/en/ adult-videos.example/12 adult-dating.example/fr/5 www.adult-chat.example/live adult-x-cams.example/en/31 x-rated.example/es/2
porn.example/en/1 free-porn-tube.example/watch xxx.example/ xxx-movies.example/en/77 sex-cams.example/live hot-sex.example/de/9
nude-girls.example/pics escort.example/en/6 cheap-viagra.example/buy viagra-pills.example/en/3 cialis-pharmacy.example/order pills-online.example/es/1
diet-pills.example/offer replica-watches.example/en/14 fake-bags.example/shop payday-loans.example/apply fast-loans.example/en/2 quick-cash.example/fr/10
warez.example/en/44 cracked-software.example/keygen torrent-crack.example/get free-keygen.example/de/6 spam.example/en/1 spam-links.example/farm
link-farm.example/en/88 seo-spam.example/es/5 content-farm.example/17 click-farm.example/fr/2 free-prizes.example/claim free-iphone.example/en/win
ads-tracker.example/pixel www.track-ads.example/en/19 popup-ads.example/fr/64 ad-track-network.example/es/230
"""

# Invented addresses of ordinary sites, with the same kinds of path.
ALLOWED_URLS = """
news.example/en/1 www.daily-news.example/world/20 blog.example/en/7 blog.travel.example/de/20 m.weather.example/ city-library.example/en/
university.example/physics.html www.museum.example/en/7 school.example/table cooking.example/free-recipes garden.example/en/55
history.example/fr/3 science.example/now forum.example/en/12 sports-club.example/results football.example/es/4 music-and-art.example/?page=2
health.example/en/99 www.hospital.example/live photos.example/spring theatre.example/en/8
docs.example/en/ docs.software.example/12 wiki.example/fr/5 www.wiki.example/live open-source.example/en/31 maps.example/es/2
books.example/en/1 free-books.example/read law.example/ parliament.example/en/77 council.example/live railway.example/de/9
animals.example/pics theology.example/en/6 there.example/buy other.example/en/3 thing.example/order nation.example/es/1
bread.example/offer watches-history.example/en/14 craft.example/shop bank.example/apply insurance.example/en/2 economy.example/fr/10
radio.example/en/44 software.example/download research.example/get statistics.example/de/6 letters.example/en/1 friends.example/family
farmers-market.example/en/88 engineering.example/es/5 astronomy.example/17 chess.example/fr/2 language.example/learn winter.example/en/snow
bakery.example/en/214 www.cinema.example/en/773 m.recipes.example/fr/825 gallery.example/de/49 village-hall.example/en/625.html
gardening-tips.example/en/302 www.bridge-builders.example/fr/41 northern-trails.example/de/18 m.orchestra.example/es/507 weather-station.example/en/960
"""


def host_and_path(url: Column | str) -> list[Column]:
    """host: after the first ``://``, A to Z lower-cased. path: then up to ``?``, ``#`` or the end. Both empty for a null url or one without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return [F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")]


def matching_rule(rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits the columns host and path, and its verdict; null without one.

    A rule fits its host and all subdomains where the path starts with the rule's.
    Rules are a list kept by hand; they become one expression.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decides, text in sorted(rules, key=lambda x: len(x[1])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decides)).otherwise(verdict)
    return rule, verdict


def ngrams() -> Column:
    """Character n-grams of the columns host and path, marked by where they come from."""

    def of(name: str, n: int) -> Column:
        text = F.concat(F.lit("^"), F.col(name), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(f"{name}:"), F.substr(text, at, F.lit(n))))

    return F.concat(*[of(name, n) for name in ("host", "path") for n in NGRAMS])


def train(spark: SparkSession, blocked: Sequence[str], allowed: Sequence[str]) -> PipelineModel:
    """Fit the classifier to addresses written as host and path; a small table, in one partition for the same model each time."""
    rows = [(f"http://{url}", float(label)) for label, urls in ((1, blocked), (0, allowed)) for url in urls]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    table = table.select("label", *host_and_path("url")).withColumn("ngrams", ngrams())
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(regParam=0.01, maxIter=50)]).fit(table)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, model: PipelineModel | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_probability.

    A rule that fits decides; else the classifier does, at even odds. Repeated rows are
    judged each, and other columns are ignored.
    """
    model = model or train(pages.sparkSession, BLOCKED_URLS.split(), ALLOWED_URLS.split())
    parts = pages.select("page_id", *host_and_path("url")).withColumn("ngrams", ngrams())
    judged = model.transform(parts).withColumn("block_probability", vector_to_array("probability")[1])
    rule, verdict = matching_rule(rules)
    guess = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, guess).alias("verdict"), "block_probability")
