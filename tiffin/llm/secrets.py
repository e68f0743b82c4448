"""Search for credentials in versioned texts, with a ledger of what was already searched."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import fresh_dir


@dataclass(frozen=True)
class Rule:
    """A pattern (Java syntax), the group that holds the secret, and the fewest characters that group must have."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
    Rule("hosted_git", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 28),
)
RULES_VERSION = 1

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Every match of one rule, leftmost first without overlaps, as (start, rank, kind, end) in code points.

    The text between the matches comes from splitting at them; running sums of both lengths give the places.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    secrets = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length) if rule.group else F.transform(found, F.char_length)
    steps = F.zip_with(F.zip_with(gaps, F.transform(found, F.char_length), lambda gap, size: F.struct(gap.alias("gap"), size.alias("size"))), secrets, lambda m, secret: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), secret.alias("secret")))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        start, end = done["at"] + m["gap"], done["at"] + m["gap"] + m["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["secret"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    # The piece after the last match has no partner in the zipped arrays.
    searched = F.aggregate(F.filter(steps, lambda m: m["size"].isNotNull()), none, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), searched).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: int = RULES_VERSION) -> DataFrame:
    """Search every version's text once and return each path with its findings: (path, blob, spans).

    ``versions`` has a path and a text per row, one row for every version ever stored. A text's SHA-256 is its blob; a
    null text is empty, and a null path is a path like any other. ``ledger`` is a folder that keeps the findings of each blob and rules version: only pairs that
    it lacks are searched, however many paths hold the blob, and then added. Later runs on the same ledger search only
    what is new. ``spans`` is ordered by start, then rule; texts without findings have an empty list.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    named = versions.select("path", F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"), text.alias("text"))
    schema = f"blob BINARY, rules_version INT, spans ARRAY<{SPAN}>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)  # so that a new ledger can be read
    known = spark.read.schema(schema).parquet(ledger).filter(F.col("rules_version") == rules_version)

    unseen = named.groupBy("blob").agg(F.min("path").alias("first_path")).join(known.select("blob"), "blob", "left_anti").withColumnRenamed("blob", "new_blob")
    found = F.array_sort(F.concat(*(spans_of(F.col("text"), rule, rank) for rank, rule in enumerate(rules))))
    (
        named.join(unseen, (F.col("blob") == F.col("new_blob")) & F.col("path").eqNullSafe(F.col("first_path")))
        .select("blob", F.lit(rules_version).alias("rules_version"), found.alias("spans"))
        .write.mode("append").parquet(ledger)
    )
    findings = spark.read.schema(schema).parquet(ledger).filter((F.col("rules_version") == rules_version) & (F.size("spans") > 0))
    return (
        named.select("path", "blob")
        .join(findings.select("blob", "spans").dropDuplicates(["blob"]), "blob", "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))
    )


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one."""
    none = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = text.substr(done["at"].cast("int") + 1, F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        clear = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(clear, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"))

    rest = lambda done: F.concat(done["text"], text.substr(done["at"].cast("int") + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, none, step, rest)).otherwise(text)


def mask_secrets(documents: DataFrame, ledger: str) -> DataFrame:
    """``documents`` with the same rows and columns, and every secret in ``text`` replaced by a mask.

    Findings belong to the text alone, so rows with a null or repeated ``doc_id`` are masked too. Null texts stay null.
    """
    spans = scan_versions(documents.select(F.col("doc_id").alias("path"), "text"), ledger).filter(F.size("spans") > 0)
    found = spans.groupBy("blob").agg(F.first("spans").alias("spans"))
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    joined = documents.alias("d").join(found.alias("f"), blob == F.col("f.blob"), "left")
    kept = [F.col(f"d.`{c}`") if c != "text" else F.when(F.col("f.blob").isNull(), F.col("d.text")).otherwise(masked(F.col("d.text"), F.col("f.spans"))).alias("text") for c in documents.columns]
    return joined.select(*kept)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: matches of each base rule, a digest of their spans, and the spans of all rules."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_versions(documents.select(F.col("doc_id").alias("path"), "text"), fresh_dir(spark, "secret-ledger"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["rank"] < 3)
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in RULES[:3]]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
