"""Allowing or blocking URLs: explicit rules first, then a classifier on the characters of host and path."""

from __future__ import annotations

from functools import reduce

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import add_computed
from .hashed_logistic import HashedLogistic, character_grams

#: (host, path) prefixes and their verdict; a rule holds for its host and all subdomains, and the longest one decides.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Labelled hosts and paths, made up from words that are usual on such sites.
BLOCKED_URLS = (
    "casino-royal.net/play", "www.bestcasino.org/en/48", "blog.online-casino-bonus.net/de/85.html", "poker-win.org/free", "m.win-jackpot.net/fr/159",
    "www.free-slots.org/en/196", "sports-bets.net/odds", "www.bets-today.org/es/270", "blog.free-betting-tips.net/", "lottery-winner.org/en/344",
    "m.cheap-viagra.net/de/381.html", "www.pills-online.org/order", "cheap-meds.net/fr/455", "www.discount-pharmacy-pills.org/en/492", "blog.diet-pills.net/offer",
    "adult-videos.org/es/566", "m.adult-chat.net/cams", "www.xxx-adult.org/en/640", "porn-x.net/de/677.html", "www.sex-x-dating.org/join",
    "blog.spam-mailer.net/fr/751", "bulk-spam.org/en/788", "m.link-farm.net/links", "www.seo-link-farm.org/es/862", "spam-links.net/farm",
    "www.ads-server.org/en/36", "blog.ads-banner.net/de/73.html", "click-track.org/pixel", "m.adtrack.net/fr/147", "www.popup-ads.org/en/184",
    "warez-download.net/crack", "www.keygen-crack.org/es/258", "blog.torrent-free.net/movies", "replica-watches.org/en/332", "m.fast-loan-cash.net/de/369.html",
    "www.work-from-home-cash.org/", "get-rich-quick.net/fr/443", "www.free-iphone-winner.org/en/480", "blog.crypto-doubler.net/invest", "miracle-cure.org/es/554",
)
ALLOWED_URLS = (
    "en.encyclopedia.net/wiki/River", "news.daily.org/en/2021", "blog.gardener.net/en/12", "docs.library.org/guide/install", "www.university.net/research",
    "m.weather.org/de/berlin", "recipes.kitchen.net/en/bread.html", "www.museum.org/fr/visit", "history.town.net/archive/1890", "science.journal.org/article/77",
    "forum.linux.net/thread/42", "www.government.org/law", "blog.teacher.net/de/101", "thesis.institute.org/en/5", "m.theater.net/en/310",
    "blog.thomas.org/en/221", "www.theory.net/de/17", "therapy.clinic.org/en/91", "thermal.physics.net/en/480", "northern.travel.org/en/640",
    "blog.theresa.net/en/733", "www.others.org/en/9", "m.earth.net/en/118", "health.ministry.org/es/33", "thatcher.history.net/en/260",
    "books.reader.org/en/chapter/3", "maps.atlas.net/en/europe", "www.hospital.org/contact", "birds.nature.net/en/owl", "chess.club.org/en/openings",
    "music.orchestra.net/en/season", "opensource.project.org/readme", "www.cathedral.net/en/tour", "philosophy.stanza.org/en/55", "blog.writer.net/de/88",
    "www.station.org/timetable", "architecture.review.net/fr/21", "www.bakery.org/de/brot", "statistics.office.net/en/700", "poems.author.org/en/14",
)


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://`` and for NULL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=URL_RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that holds, or NULL."""
    def add(found: Column | None, rule: tuple[str, str]) -> Column:
        name, slash, start = rule[0].partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        value = F.struct(F.lit(rule[0]).alias("rule"), F.lit(rule[1]).alias("verdict"))
        return F.when(fits, value) if found is None else found.when(fits, value)

    return reduce(add, sorted(rules, key=lambda r: (-len(r[0]), r[0])), None)


def _features(host: str, path: str) -> np.ndarray:
    """Runs of three to five bytes; the dots around a host mark where its names begin and end."""
    return character_grams(f".{host}.{path}.....".encode(), (3, 4, 5))


def fit_url_model(blocked=BLOCKED_URLS, allowed=ALLOWED_URLS) -> HashedLogistic:
    """Probability that a URL is unwanted, from labelled ``host/path`` texts."""
    pairs = [(*url.partition("/")[::2], bad) for bad, urls in ((True, blocked), (False, allowed)) for url in urls]
    return HashedLogistic([_features(host, f"/{path}") for host, path, _ in pairs], [bad for *_, bad in pairs], folds=10)


def judge_urls(pages: DataFrame, rules=URL_RULES, model: HashedLogistic | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, unwanted`` for each row of ``pages(page_id, url)``.

    ``unwanted`` is the classifier's probability, which decides (from 0.5) where no rule holds. URLs that are NULL or have
    no ``://`` have an empty host and path; nothing speaks against them, so they are allowed.
    """
    model = pages.sparkSession.sparkContext.broadcast(model or fit_url_model())
    parts = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    parts = parts.select("*", F.col("host").alias("_h"), F.col("path").alias("_p"))

    def score(hosts: list[str], paths: list[str]) -> list:
        return [[model.value.probability(_features(h, p)) if h else 0.0 for h, p in zip(hosts, paths)]]

    judged = add_computed(parts, ["_h", "_p"], "unwanted double", score).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "unwanted")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
