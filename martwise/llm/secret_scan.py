"""Secret scans that read no text twice.

Every version of a file is addressed by the SHA-256 of its content, a blob. A
ledger table holds the findings of each blob under each version of the rules.
A scan reads only blobs that the ledger lacks under the present version, adds
them to it, and joins the findings back to every path that holds the blob.

All steps are DataFrame functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwise.llm.frames import unused
from martwise.session import scratch_dir

# kind: (pattern, group that holds the value, least length of that group). Kinds are
# listed in the order in which findings at the same place are reported.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
MASK = "[REDACTED]"
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def spans(text: Column, kind: str) -> Column:
    """Findings of one kind, leftmost first and without overlap; positions count code points."""
    pattern, group, least = RULES[kind]
    rank = list(RULES).index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # What lies between matches gives their places: start = all text before the match.
    places = F.aggregate(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(s["found"], F.array(F.struct(
                (s["at"] + F.length(x["gap"])).alias("start"), F.lit(rank).alias("rank"),
                (s["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind")))))
            .otherwise(s["found"]).alias("found")),
        lambda s: s["found"])
    return F.when(text.rlike(pattern), places).otherwise(F.array().cast(FINDINGS))


def findings(text: Column) -> Column:
    """All findings in a text by start, then by kind."""
    return F.sort_array(F.concat(*[spans(text, kind) for kind in RULES]))


def blob(text: Column) -> Column:
    """Content address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan(versions: DataFrame, ledger: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Bring the ledger up to date with the texts of ``versions`` and return it for this rule version.

    ``versions`` has a column text; ``ledger`` is the folder of the ledger,
    made if it is absent. Returned: blob, findings. A scan that stopped before
    its table was complete is repeated by the next one. Scans that run at the same
    time may each add a blob, with the same findings.
    """
    spark = versions.sparkSession
    schema = f"blob string, findings {FINDINGS}"
    folder = f"{ledger}/rules={rule_version}"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    known = spark.read.schema(schema).parquet(folder)
    texts = versions.select(F.coalesce("text", F.lit("")).alias("text"))
    # All texts of a blob are equal. min, unlike first, lets Spark drop the known blobs
    # before it shuffles texts, as long as it can send the ledger's to every task.
    unseen = (texts.withColumn("blob", blob(F.col("text"))).groupBy("blob").agg(F.min("text").alias("text"))
              .join(known.select("blob"), "blob", "left_anti"))
    unseen.select("blob", findings(F.col("text")).alias("findings")).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def secrets_by_document(documents: DataFrame, ledger: str) -> DataFrame:
    """doc_id and findings of every row of ``documents``, read from the updated ledger."""
    # Few blobs hold secrets; all others needn't meet their documents.
    found = scan(documents, ledger).where(F.size("findings") > 0).dropDuplicates(["blob"])
    joined = documents.select("doc_id", blob(F.col("text")).alias("blob")).join(found, "blob", "left")
    return joined.select("doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def document_secrets(spark, folder: str) -> DataFrame:
    """Count and places of the secrets in every document, found over a fresh ledger."""
    found = secrets_by_document(spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "secrets"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *map(count, RULES), F.sha2(listed.cast("binary"), 256).alias("base_sha256"),
                        listed.alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """The text with each finding, overlapping ones together, replaced by ``MASK``."""
    pieces = F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(s["out"], F.when(x["start"] >= s["at"], F.concat(
                F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK))).otherwise(F.lit(""))).alias("out"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, pieces).otherwise(text)


def redact_secrets(documents: DataFrame, ledger: str) -> DataFrame:
    """``documents`` with secrets in the text masked; every row and every other column stays."""
    address, places = unused(documents.columns, "blob", "findings")
    found = scan(documents, ledger).where(F.size("findings") > 0).dropDuplicates(["blob"]).toDF(address, places)
    joined = documents.join(found, blob(documents.text) == found[address], "left")
    masked = F.when(F.col(places).isNull(), documents.text).otherwise(redacted(documents.text, F.col(places)))
    return joined.select(*[masked.alias("text") if c == "text" else documents[c] for c in documents.columns])
