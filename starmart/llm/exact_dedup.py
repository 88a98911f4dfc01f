"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, which makes equal texts give
equal chunks and lets texts share the chunks they have in common. Each chunk
becomes a short identifier, verified to stand for one chunk only, and a
document becomes the ordered list of its identifiers. Only these recipes are
grouped and joined; the texts are read once and never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The fewest and most bytes of a chunk; only a text's last one may be shorter.
SHORTEST_CHUNK, CHUNK_CHARS = 128, 8192


def cut_pattern() -> str:
    """A chunk: it ends behind the first three characters whose last bytes leave 2, 0 and 3 when divided by four.

    Text bytes stand as one character each. The last byte of a character
    varies in every script, while those before it hardly do and are skipped.
    """
    lead = r"(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]|[\xF0-\xF7][\x80-\xBF]{2})?"
    last = ["[" + "".join(f"\\x{byte:02X}" for byte in range(rest, 0xC0, 4)) + "]" for rest in (2, 0, 3)]
    return f"(?s).{{{SHORTEST_CHUNK},{CHUNK_CHARS - 12}}}?{lead.join(last)}|.{{1,{CHUNK_CHARS}}}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; their concatenation is the text, with each UTF-8 byte as one character."""
    return F.regexp_extract_all(F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(cut_pattern()), F.lit(0))


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ordered chunk identifiers, its length and the digest of its text without white space.

    An identifier is a chunk's 64-bit hash. Hashes that stand for chunks with
    different SHA-256 digests are ambiguous; documents that hold one carry
    those digests in ``exact`` as well, so equal recipes mean equal chunks.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    read = docs.select(
        F.col(id_col).alias("doc_id"), F.length(text).alias("chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("bare")
    ).withColumn("chunks", chunks(F.col("bare")))
    hashed = read.select(
        "doc_id", "chars", F.sha2("bare", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    ).checkpoint()
    distinct = hashed.select(F.explode(F.arrays_zip("recipe", "digests")).alias("chunk")).select("chunk.*").distinct()
    twice = distinct.groupBy("recipe").count().where("count > 1")
    # Hardly ever more than none: a trillion distinct chunks share about thirty thousand hashes.
    ambiguous = twice.agg(F.collect_set("recipe")).scalar()
    marked = hashed.withColumn("ambiguous", ambiguous)
    exact = F.filter("digests", lambda _, i: F.array_contains("ambiguous", F.get("recipe", i)))
    return marked.withColumn("exact", exact).drop("digests", "ambiguous")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal without white space, and the one of each that stays.

    Null counts as empty, and all empty texts are equal. The row with the
    most characters in its original text stays, then the smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Rows that repeat an id and text are one
    document and get equal results; rows without an id stay only where no
    other row of their text has one. Other columns are ignored.
    """
    listed = recipes(docs, id_col, text_col)
    best = F.min(F.struct(F.col("doc_id").isNull(), -F.col("chars"), "doc_id"))["doc_id"]
    groups = listed.groupBy("recipe", "exact").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, ["recipe", "exact"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
