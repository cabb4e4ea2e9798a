"""Reports on readers: cards that may belong to one person, and titles borrowed by the same readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import strip_whitespace
from lendlake.operators.groups import linked_groups
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.plans.reports import comparable_name


def one_typing_error_apart(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``clean_name`` one typing error apart.

    Names are never compared in pairs.  Each name is listed with every single
    character left out, ``rest``.  Two names with the same rest are one error
    apart if the missing characters stood at the same place (one replaced),
    or at neighbouring places and are equal (two swapped); a name that is
    another's rest lacks one character.  All names of one rest and place are
    linked to the first of them.
    """
    name = F.col("clean_name")
    places = F.sequence(F.lit(1), F.length(name))
    shorter = F.transform(
        places, lambda i: F.struct(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))).alias("rest"), i.alias("place"), F.substring(name, i, F.lit(1)).alias("missing"))
    )
    rests = names.select("clean_name", F.inline(shorter))
    replaced = rests.groupBy("rest", "place").agg(F.min("clean_name").alias("b"))
    links = rests.join(replaced, ["rest", "place"]).select(name.alias("a"), "b")
    swapped = rests.select("rest", (F.col("place") + 1).alias("place"), "missing", name.alias("b"))
    links = links.union(rests.join(swapped, ["rest", "place", "missing"]).select(name.alias("a"), "b"))
    lacking = rests.select(name.alias("a"), F.col("rest").alias("clean_name")).join(names, "clean_name").select("a", name.alias("b"))
    return links.union(lacking).where("a != b").distinct()


def same_person_cards(customers: DataFrame) -> DataFrame:
    """Cards whose holders' names are linked by typing errors: ``group_name``, ``clean_name``, ``customer_pk``, ``cards``.

    Names are compared without regard to case and white space; names of only
    white space are left out.  Groups with one card are left out too.
    """
    listed = customers.where("customer_name IS NOT NULL").select(comparable_name("customer_name").alias("clean_name"), "customer_pk")
    listed = listed.where("clean_name != ''").distinct()
    groups = linked_groups(one_typing_error_apart(listed.select("clean_name").distinct()))
    named = listed.join(groups.toDF("clean_name", "group_name"), "clean_name", "left").withColumn("group_name", F.coalesce("group_name", "clean_name"))
    cards = named.groupBy("group_name").agg(F.count_distinct("customer_pk").alias("cards")).where("cards > 1")
    return named.join(cards, "group_name").select("group_name", "clean_name", "customer_pk", "cards")


def titles_together(enriched: DataFrame, n: int = 1000) -> DataFrame:
    """Pairs of titles that at least two readers, and one in ``n`` of all, have both borrowed.

    A title that too few readers have borrowed is in no such pair, so only
    frequent titles are paired; with b titles a reader on average there are at
    most ``n * b`` of them, however large the export.  That also bounds the
    pairs of a card with very many loans, which are made by a join, in
    parallel, and counted before they are moved.
    """
    borrowed = enriched.where("book_name IS NOT NULL AND book_customer_fk IS NOT NULL")
    borrowed = borrowed.select(F.col("book_customer_fk").alias("reader"), strip_whitespace("book_name").alias("title")).distinct()
    everyone = borrowed.agg(F.count_distinct("reader")).first()[0]
    enough = (F.col("readers") >= 2) & (F.col("readers") * n >= everyone)
    readers = borrowed.groupBy("title").agg(F.count(F.lit(1)).alias("readers"))
    frequent = borrowed.join(readers.where(enough).select("title"), "title")
    pairs = frequent.toDF("title_a", "reader").join(frequent.toDF("title_b", "reader"), "reader").where("title_a < title_b")
    together = pairs.groupBy("title_a", "title_b").agg(F.count(F.lit(1)).alias("readers")).where(enough)
    found = together.join(readers.toDF("title_a", "readers_a"), "title_a").join(readers.toDF("title_b", "readers_b"), "title_b")
    lift = F.col("readers") * F.lit(float(everyone)) / (F.col("readers_a").cast("double") * F.col("readers_b"))
    return found.select("title_a", "title_b", "readers", "readers_a", "readers_b", lift.alias("lift"))


# ---------------------------------------------------------------- jobs over a folder of exports


def same_person_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards to check before loans are counted per customer: their holders' names differ by typing errors."""
    return same_person_cards(keyed.typed_customers(spark, data_dir))


def titles_borrowed_together_job(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Titles that many of the same readers borrowed, for recommendations and shelving."""
    return titles_together(keyed.enriched_loans(spark, data_dir), n)


# ---------------------------------------------------------------- DuckDB statements of the same rules

TITLES_BORROWED_TOGETHER_SQL = f"""
WITH {q.keyed_ctes()},
borrowed AS (SELECT DISTINCT book_customer_fk AS reader, {q.strip_ws("book_name")} AS title FROM loans_enriched
  WHERE book_name IS NOT NULL AND book_customer_fk IS NOT NULL),
everyone AS (SELECT count(DISTINCT reader) AS everyone FROM borrowed),
titles AS (SELECT title, count(*) AS readers FROM borrowed GROUP BY 1),
pairs AS (SELECT a.title AS title_a, b.title AS title_b, count(*) AS readers
  FROM borrowed a JOIN borrowed b ON a.reader = b.reader AND a.title < b.title GROUP BY 1, 2)
SELECT title_a, title_b, p.readers, a.readers AS readers_a, b.readers AS readers_b,
  CAST(p.readers AS DOUBLE) * everyone / (CAST(a.readers AS DOUBLE) * b.readers) AS lift
FROM pairs p JOIN titles a ON title_a = a.title JOIN titles b ON title_b = b.title, everyone
WHERE p.readers >= 2 AND p.readers * 1000 >= everyone"""
