"""Find credentials in texts, with DataFrame functions only.

Assigned secrets, access key ids and long hexadecimal runs are reported wherever they stand. Parts
that prove little alone (a user name, a bare secret-like string, an address of a service) are
weak candidates: they are joined as intervals of one text and reported only where parts that
complement each other, a secret and an identifier or an endpoint, stand within reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.tables import stored

# Patterns of what is reported alone, with the group and length that a match must have to count.
# The hexadecimal pattern takes whole runs, so its least length can stand in the pattern itself.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
# Patterns of weak parts.
PARTS = {
    "identifier": r"""(?i:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "secret": r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""(?:[a-z][a-z0-9+]{1,9}://[^\s"'<>]+|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,})""",
}
KINDS = (*BASE, *PARTS)
REACH = 200


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern as (start, kind's number, end), counted in code points.

    The texts between matches and the matches themselves alternate, so their lengths add up to places.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    whole = F.arrays_zip(found.alias("m"), F.slice(between, 1, F.size(found)).alias("b"))
    number = F.lit(KINDS.index(kind))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["b"])
        end = start + F.length(x["m"])
        counts = F.length(F.regexp_extract(x["m"], pattern, group)) >= least if least else F.lit(True)
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(counts, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    listed = F.aggregate(whole, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), listed).otherwise(nothing)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _linked_parts(found: DataFrame, reach: int) -> DataFrame:
    """Weak parts that a complementary part stands near: ``key`` and ``linked``, the parts' spans.

    Texts are cut into stretches of ``reach`` characters. Of two parts, the one that begins first is
    entered in every stretch from its start to ``reach`` behind its end and so meets the other where
    that begins, however long the first is. A long text is never joined with all of itself.
    """
    role = {"assign": "secret", "access": "identifier", "hex": "secret"} | {k: k for k in PARTS}
    roles = F.element_at(F.array(*(F.lit(role[k]) for k in KINDS)), F.col("s.kind") + 1)
    parts = stored(
        found.where(F.size("weak") > 0).select("key", F.explode(F.concat("base", "weak")).alias("s")).distinct()
        .select("key", "s", roles.alias("role"), F.floor(F.col("s.start") / reach).alias("stretch")))
    before = parts.select("key", F.col("s").alias("t"), F.col("role").alias("other"),
                          F.explode(F.sequence("stretch", F.floor((F.col("s.end") + reach) / reach))).alias("stretch"))
    near = (F.col("t.start") <= F.col("s.start")) & (F.col("s.start") - F.col("t.end") <= reach)
    complete = (F.col("role") != F.col("other")) & ((F.col("role") == "secret") | (F.col("other") == "secret"))
    return (parts.join(before, ["key", "stretch"]).where(complete & near)
            .select("key", F.explode(F.array("s", "t")).alias("s")).where(F.col("s.kind") >= len(BASE))
            .groupBy("key").agg(F.collect_set("s").alias("linked")))


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Per row, the id, ``base`` (strong matches) and ``spans`` (those and linked weak parts).

    Both are arrays of (start, kind, end) in the order of their places; ``kind`` is a number in
    ``KINDS``, ends are exclusive and places count code points. A null text is empty. Rows that
    repeat an id are searched one by one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    base = F.array_sort(F.concat(*(_spans(F.col("text"), k, *v) for k, v in BASE.items())))
    weak = F.concat(*(_spans(F.col("text"), k, v, 0, 0) for k, v in PARTS.items()))
    found = stored(rows.select("id", F.xxhash64("id", "text").alias("key"), base.alias("base"), weak.alias("weak")))
    return (found.join(_linked_parts(found, reach), "key", "left")
            .select(F.col("id").alias(id_col), "base",
                    F.when(F.col("linked").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "linked"))).alias("spans")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the strong ones and all spans."""
    return described_secrets(find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def described_secrets(found: DataFrame) -> DataFrame:
    """``find_secrets`` results as counts and text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
