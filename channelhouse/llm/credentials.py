"""Secret scans that link the parts of a credential.

Some parts of a credential are telling by themselves: a value assigned to a name
such as ``password``, an access identifier, a long hexadecimal string.  Others are
weak: a long random-looking string may be anything, and so may a host or address.
A weak part is reported only if a complementary part stands within
``SCOPE_CHARACTERS`` of it: a string beside an access identifier, an endpoint
beside an identifier or a secret.  The parts of all documents meet in an interval
join on (document, stretch of text), so a long document is split over many keys
and only neighbouring parts are compared.

Positions are in characters, ends exclusive.  A NULL or empty text has no spans.
Rows that repeat, ids that repeat and NULL ids are fine: spans follow the id
together with the text.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCOPE_CHARACTERS = 200

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_NAME = "(?i)passw|secret|token|api_?key"
ACCESS_ID = "AKIA[A-Z0-9]{14,}"
HEXADECIMAL = "[0-9a-f]{16,}"
RANDOM_STRING = "[A-Za-z0-9+/]{32,}={0,2}"
ENDPOINT = r"""https?://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"""

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, test: Column, least: int = 0) -> Column:
    """Spans of all matches in texts that pass the cheap test; the second group has ``least`` characters."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), 2 if least else 0), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + part["between"]
        end = begin + part["length"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = F.when(part["value"] >= least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    parts = F.arrays_zip(
        F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("length"), values.alias("value")
    )
    found = F.aggregate(parts, start, step, lambda all_of_them: all_of_them["spans"])
    return F.when(test, found).otherwise(F.array().cast(SPANS))


def find_parts(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``telling`` and ``weak``, the spans of both sorts of parts."""
    text = F.coalesce(F.col(column), F.lit(""))
    telling = F.concat(
        _spans(text, ASSIGNMENT, "assign", text.rlike(ASSIGNED_NAME), least=12),
        _spans(text, ACCESS_ID, "access", text.contains("AKIA")),
        _spans(text, HEXADECIMAL, "hex", text.rlike(HEXADECIMAL)),
    )
    weak = F.concat(
        _spans(text, RANDOM_STRING, "key", text.rlike(RANDOM_STRING)),
        _spans(text, ENDPOINT, "endpoint", text.contains("://") | text.rlike(r"[0-9]\.[0-9]{1,3}\.[0-9]")),
    )
    return docs.withColumns({"telling": telling, "weak": weak})


def link_parts(found: DataFrame, scope: int = SCOPE_CHARACTERS) -> DataFrame:
    """Weak parts with a complementary part in scope: (part_of, linked), per ``part_of`` one row."""
    both = found.filter("size(telling) > 0 AND size(weak) > 0").select("part_of", "telling", "weak").distinct()
    weak = both.select("part_of", F.explode("weak").alias("w")).withColumn("stretch", F.expr(f"w.start div {scope}"))
    # A telling part is entered in every stretch in which a weak part near it can begin or end.
    telling = both.select("part_of", F.explode("telling").alias("t")).select(
        "part_of", "t",
        F.explode(F.sequence(F.expr(f"(t.start - {scope}) div {scope} - 1"), F.expr(f"(t.end + {scope}) div {scope}"))).alias("stretch"),
    )
    reach = weak.select("part_of", "w", F.explode(F.sequence("stretch", F.expr(f"w.end div {scope}"))).alias("stretch"))
    near = (
        (reach["part_of"] == telling["part_of"]) & (reach["stretch"] == telling["stretch"])
        & (F.col("w.start") <= F.col("t.end") + scope) & (F.col("t.start") <= F.col("w.end") + scope)
        & ((F.col("w.start") >= F.col("t.end")) | (F.col("t.start") >= F.col("w.end")))
        & ((F.col("w.kind") == KINDS.index("endpoint")) | (F.col("t.kind") == KINDS.index("access")))
    )
    linked = reach.join(telling, near, "left_semi")
    return linked.groupBy("part_of").agg(F.collect_set("w").alias("linked"))


def with_credentials(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``telling`` and ``linked``: telling parts, and weak parts that others confirm."""
    part_of = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(column), F.length(column))
    found = find_parts(docs.withColumn("part_of", part_of), column).drop(column).checkpoint()
    joined = found.join(link_parts(found), "part_of", "left")
    return joined.withColumn("linked", F.coalesce("linked", F.array().cast(SPANS))).drop("part_of", "weak")


def _cut_out(text: Column, spans: Column) -> Column:
    """The text with ``[removed]`` for each span; names of assigned values stay."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(so_far: Column, span: Column) -> Column:
        name = F.regexp_extract(text.substr(span["start"] + 1, span["end"] - span["start"]), ASSIGNMENT, 1)
        mark = F.when(span["kind"] == KINDS.index("assign"), F.concat(name, F.lit("=[removed]"))).otherwise("[removed]")
        before = text.substr(so_far["at"] + 1, span["start"] - so_far["at"])
        # A span that begins inside the one before only makes it longer.
        pieces = F.when(span["start"] >= so_far["at"], F.concat(so_far["pieces"], F.array(before, mark)))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"), pieces.otherwise(so_far["pieces"]).alias("pieces")
        )

    def joined(done: Column) -> Column:
        return F.concat(F.array_join(done["pieces"], ""), text.substr(done["at"] + 1, F.length(text)))

    return F.aggregate(F.array_sort(spans), start, step, joined)


def redact(docs: DataFrame, column: str = "text") -> DataFrame:
    """All documents; telling parts, and weak parts that others confirm, replaced by ``[removed]``."""
    part_of = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(column), F.length(column))
    found = find_parts(docs.select("doc_id", column).withColumn("part_of", part_of), column)
    found = found.select("part_of", "telling", "weak").filter("size(telling) > 0 AND size(weak) > 0").distinct().checkpoint()
    linked = found.join(link_parts(found), "part_of").select("part_of", F.concat("telling", "linked").alias("spans"))
    text = F.col(column)
    value = F.regexp_replace(text, ASSIGNMENT.replace("]+)", "]{12,})"), "$1=[removed]")
    for pattern in (ACCESS_ID, HEXADECIMAL):
        value = F.regexp_replace(value, pattern, "[removed]")
    value = F.when(F.col("spans").isNull(), value).otherwise(_cut_out(text, F.col("spans")))
    # Whole rows are kept in one column, so that no name can clash with an added one.
    joined = docs.select(F.struct("*").alias("own"), column, part_of.alias("part_of")).join(linked, "part_of", "left")
    return joined.select(F.col("own").withField(column, value).alias("own")).select("own.*")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the telling
    spans), spans (those and the linked ones).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counts = [
        F.expr(f"cast(size(filter(telling, s -> s.kind = {k})) AS bigint)").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS[:3])
    ]
    return with_credentials(docs).select(
        "doc_id", *counts,
        F.sha2(listed(F.col("telling")), 256).alias("base_sha256"),
        listed(F.concat("telling", "linked")).alias("spans"),
    )
