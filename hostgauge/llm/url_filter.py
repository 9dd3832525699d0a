"""Allow or block URLs by site rules, and by their characters where no rule fits.

A logistic regression on hashed character n-grams of host and path learns from
a small table of labelled URLs. Training and scoring are DataFrame expressions:
each step of the training sums the gradient per n-gram in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Site rules: host with the start of the path, and the verdict.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Words that sites a text corpus does without go by: gambling, adult sites, drug shops, dubious money, trackers, link farms, piracy.
UNWANTED_WORDS = """
casino poker roulette jackpot slots bingo bets betting lottery gamble wager blackjack baccarat sportsbook highroller
escort adult porn xxx sex nude cams hookup erotic fetish milf swingers hentai
viagra cialis pills cheapmeds steroids slimming botox replica counterfeit rolex
payday quickloans forex airdrop giveaway prize winner claimnow freemoney getrich ponzi
ads adserver banner popup clickbait tracker trackpixel affiliate redirect doubleclick
spam linkfarm backlinks seoboost buytraffic followers autolikes contentmill doorway
torrent warez crack keygen serialz nulled cheats aimbot hacktool malware phishing
""".split()
# Words that other sites go by: learning, public life, trades, pastimes, and names of people and places.
WANTED_WORDS = """
library university school museum garden history science news weather recipes travel manual hospital forum poetry theatre
transport archive orchestra law parliament mathematics football bakery rivers organic farm free press railway village
church council charity research journal biology chemistry physics music cinema books reading writers language dictionary
maps cycling hiking birds forest ocean climate energy health nursing dentist clinic market harbour lighthouse castle
gallery painting pottery knitting carpentry engineering robotics software database network kernel astronomy geology
island bridge canal festival concert choir piano chess crossword rugby tennis race track swimming kitchen coffee cheese
vineyard orchard beekeeping horses veterinary students teachers exams embassy police bank insurance housing architecture
thornton anderson henderson eastwood whitstable leighton martinez fontaine lindqvist schneider okafor tanaka moreau bristol
heidelberg toledo normandy aberdeen winterthur salamanca montreal ingleton weatherby richards hathaway sheringham
""".split()
# A site's address from two of its words.
SHAPES = (
    "https://{0}-{1}.com/", "http://www.{0}{1}.net/index.html", "https://{0}.org/{1}/12", "https://blog.{0}.co.uk/en/{1}",
    "http://{1}.{0}.info/2021/04", "https://m.{0}-{1}.de/de/77", "https://www.{0}.fr/fr/305?page=2",
)
WANTED_FOR_EACH = 2  # unwanted sites are the fewer ones

LENGTHS = (3, 4, 5)
SCALE = 8.0  # keeps the sum over a usual URL's n-grams near one
BUCKETS = 1 << 14
STEPS = 20
RATE = 100.0
PENALTY = 1e-5


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL column; empty where there is no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null where none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(text: Column, kind: int, length: int) -> Column:
    """Buckets of all character n-grams of a text between marks for its ends."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - length + 1, F.lit(1)))
    bucket = lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(marked, i, F.lit(length))), F.lit(BUCKETS)).cast("int")
    return F.transform(starts, bucket)


def url_features(host: Column, path: Column) -> Column:
    """The distinct n-gram buckets of host and path, and one that all URLs share."""
    grams = [_grams(part, kind, n) for kind, part in enumerate((host, path)) for n in LENGTHS]
    return F.array_distinct(F.concat(*grams, F.array(F.lit(BUCKETS))))


def _chance(features: Column, weights: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(features, F.lit(0.0), lambda s, i: s + F.get(table, i))
    return 1 / (1 + F.exp(-(total / F.lit(SCALE))))


def train(labelled: DataFrame) -> list[float]:
    """Weights per bucket from a small table of url and unwanted (0 or 1).

    Gradient descent with momentum; Spark sums each step's gradient per bucket,
    and at most one number per bucket comes back.
    """
    rows = labelled.select(url_features(*host_and_path("url")).alias("features"), F.col("unwanted").cast("double").alias("unwanted")).cache()
    count = rows.count()
    weights, speed = [0.0] * (BUCKETS + 1), dict[int, float]()
    for _ in range(STEPS):
        off = F.col("unwanted") - _chance(F.col("features"), weights)
        each = rows.select("features", off.alias("off")).select(F.explode("features").alias("bucket"), "off")
        for bucket, slope in each.groupBy("bucket").agg(F.sum("off")).collect():
            speed[bucket] = 0.8 * speed.get(bucket, 0.0) + slope / SCALE / count - PENALTY * weights[bucket]
            weights[bucket] += RATE * speed[bucket]
    rows.unpersist()
    return weights


def site_urls(words: Sequence[str], each: int) -> list[str]:
    """`each` addresses that begin with every word, with other words of the list beside it."""
    partner = lambda i, k: words[(i * 7 + k * 11 + 3) % len(words)]
    return [SHAPES[(i + k) % len(SHAPES)].format(w, partner(i, k)) for i, w in enumerate(words) for k in range(each)]


def labelled_urls(
    spark: SparkSession, unwanted: Sequence[str] = UNWANTED_WORDS, wanted: Sequence[str] = WANTED_WORDS, each: int = 4
) -> DataFrame:
    """The small table the URL model learns from: url and unwanted (0 or 1), made from words that sites go by."""
    more = -(-each * WANTED_FOR_EACH * len(unwanted) // len(wanted))
    tables = [(1, site_urls(unwanted, each)), (0, site_urls(wanted, more))]
    rows = [F.struct(F.split(F.lit(" ".join(urls)), " ").alias("urls"), F.lit(y).alias("unwanted")) for y, urls in tables]
    return spark.range(1).select(F.inline(F.array(*rows))).select(F.explode("urls").alias("url"), "unwanted")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """key, host, path, rule, verdict and chance (of being unwanted) of every URL.

    The longest fitting rule decides; where none fits, a chance of one half or
    more blocks. Null and odd URLs have an empty host and path and are judged
    like any other. Repeated rows stay.
    """
    weights = train(labelled)
    parts = pages.select(F.col(key), *[c.alias(n) for c, n in zip(host_and_path(url), ("host", "path"), strict=True)])
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    chance = _chance(url_features(F.col("host"), F.col("path")), weights)
    judged = parts.select(key, "host", "path", rule.alias("rule"), verdict.alias("said"), chance.alias("chance"))
    by_chance = F.when(F.col("chance") >= 0.5, "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", F.coalesce("said", by_chance).alias("verdict"), "chance")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), labelled_urls(spark))
