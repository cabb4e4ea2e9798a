"""Which web pages to fetch or keep, judged by their URL alone.

Listed rules decide first.  All other URLs are judged by their words: names
such as ``cheappillsonline`` are split into the likeliest sequence of words,
and a multinomial naive Bayes model scores the words of host and path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed
from lendlake.sources.tables import read_export

LONGEST_WORD = 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Words whose presence in a host marks it as an unwanted one when the model is trained without labelled URLs.
UNWANTED_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "payday", "pills",
    "poker", "porn", "roulette", "sex", "slots", "spam", "torrent", "tracker", "viagra", "warez", "xxx",
)


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: F.Column, path: F.Column, rules: tuple[Rule, ...]) -> F.Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    out = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{r.host}")) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def best_split(name: str, costs: dict[str, float], letter_cost: float) -> list[str]:
    """The words of ``name`` with the least total cost (Viterbi over split points).

    A word outside ``costs`` pays ``letter_cost`` for every letter and once more.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[at][0] + costs.get(name[at:end], letter_cost * (end - at + 1)), at)
                for at in range(max(0, end - LONGEST_WORD), end)
            )
        )
    if costs.get(name, math.inf) <= best[-1][0]:  # a known word may be longer than that, if it is the whole name
        return [name]
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def visible_text(html: str) -> F.Column:
    """The text of a web page without tags, scripts, styles and character references."""
    return F.regexp_replace(html, r"(?i)<(?:script|style)\b[^<]*|<[^<>]*>|&#?[a-z0-9]{1,8};", " ")


def letter_runs(text: F.Column) -> F.Column:
    """The runs of letters a-z in lower-cased ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))


def word_counts(texts: DataFrame, hosts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all of ``texts`` (column ``text``), the parts of hyphenated host names, and the unwanted words."""
    words = texts.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    hyphenated = F.regexp_extract_all("host", F.lit("[a-z]+(?=-)|(?<=-)[a-z]+"), F.lit(0))
    names = hosts.select(F.explode(hyphenated).alias("word"))
    seeds = hosts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, UNWANTED_WORDS))).alias("word"))
    all_words = words.unionAll(names).unionAll(seeds)
    return all_words.where(F.length("word") > 1).groupBy("word").agg(F.count("word").alias("n"))


def segment_names(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """The words of every name in ``hosts`` (column ``host``): ``name``, ``words``.

    Each name meets only the counts of its own substrings, so the vocabulary
    is joined and never sent whole to any task.
    """
    names = hosts.select(F.explode(letter_runs(F.col("host"))).alias("name")).distinct()
    starts = F.sequence(F.lit(1), F.length("name"))
    lengths = F.sequence(F.lit(1), F.lit(LONGEST_WORD))
    parts = F.flatten(F.transform(starts, lambda s: F.transform(lengths, lambda n: F.substring("name", s, n))))
    parts = F.array_distinct(F.array_append(parts, F.col("name")))
    known = names.select("name", F.explode(parts).alias("word")).join(counts, "word", "left")
    lexicon = F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n")))
    total = max(2, counts.agg(F.sum("n")).first()[0] or 0)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for name, lexicon in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                costs = {known["word"]: math.log(total / known["n"]) for known in lexicon}
                words.append(best_split(name, costs, math.log(total) / 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return known.groupBy("name").agg(lexicon.alias("lexicon")).mapInArrow(split, "name string, words array<string>")


def judge_urls(
    pages: DataFrame, texts: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, labelled: DataFrame | None = None
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages`` (with a ``url``).

    ``texts`` (column ``text``) supplies the word frequencies.  The model is
    trained on ``labelled``, if given: ``url`` and ``blocked`` (a boolean; rows
    where it is null are left out).  Otherwise it is trained on all pages: those with
    an unwanted word in their host stand for blocking, all others for allowing.
    ``score`` is its log odds for blocking; without a rule, URLs above 0 are
    blocked.  Words that the training URLs lack do not count.  Hosts without a
    letter a-z are judged by their paths.  Null and malformed URLs have an empty
    host and path, no score, and are allowed.  Repeated rows are judged alike,
    each counting once in training; without pages there are no rows.
    """
    host, path = url_parts("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    path_words = F.array_sort(F.array_distinct(letter_runs(F.col("path"))))
    readable = (F.col("host") != "") | (F.col("path") != "")
    seen = urls.select("host", "path", F.lit(None).cast("boolean").alias("label"))
    if labelled is not None:
        seen = seen.unionAll(labelled.where("blocked IS NOT NULL").select(host, path, "blocked"))
    shapes = checkpointed(seen.where(readable).groupBy("host", path_words.alias("path_words"), "label").agg(F.count(F.lit(1)).alias("pages")))
    hosts = shapes.select("host").distinct()
    split = segment_names(hosts, checkpointed(word_counts(texts, hosts)))
    named = hosts.select("host", F.explode(letter_runs(F.col("host"))).alias("name"))
    host_words = checkpointed(
        named.join(split, "name").groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("host_words"))
    )
    unwanted = F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED_WORDS))) if labelled is None else F.col("label")
    # Hosts without a letter a-z, such as IPv4 addresses, have no words; their paths count all the same.
    own_words = F.coalesce("host_words", F.array().cast("array<string>"))
    known = shapes.join(host_words, "host", "left").withColumn("host_words", own_words).withColumn("blocked", unwanted)
    tokens = known.withColumn("token", F.explode(F.array_distinct(F.concat("host_words", "path_words"))))
    blocked, allowed = (F.sum(F.when(F.col("blocked") == b, F.col("pages")).otherwise(0)) for b in (True, False))
    per_token = checkpointed(tokens.groupBy("token").agg(blocked.alias("blocked_n"), allowed.alias("allowed_n")).where("blocked_n + allowed_n > 0"))
    sums = per_token.agg(F.sum("blocked_n"), F.sum("allowed_n"), F.count("token")).first()
    classes = known.agg(blocked, allowed).first()
    n_blocked, n_allowed, vocabulary = (x or 0 for x in sums)
    prior = math.log(((classes[0] or 0) + 1) / ((classes[1] or 0) + 1))
    odds = F.log((F.col("blocked_n") + 1) / (n_blocked + vocabulary + 1)) - F.log((F.col("allowed_n") + 1) / (n_allowed + vocabulary + 1))
    scored = (
        tokens.where("label IS NULL")
        .select("host", "path_words", "token")
        .join(per_token.select("token", odds.alias("odds")), "token")
        .groupBy("host", "path_words")
        .agg((F.sum("odds") + prior).alias("score"))
    )
    found = rule_for(F.col("host"), F.col("path"), rules)
    judged = urls.withColumn("path_words", path_words).join(scored, ["host", "path_words"], "left")
    judged = judged.withColumn("score", F.coalesce("score", F.when(readable, F.lit(prior))))
    by_words = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", found["rule"].alias("rule"), F.coalesce(found["verdict"], by_words).alias("verdict"), "score"
    )


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL; word frequencies come from the pages' own text."""
    pages = read_export(spark, data_dir, "pages")
    return judge_urls(pages, pages.select(visible_text("html").alias("text")))
