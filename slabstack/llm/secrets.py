"""Leaked credentials in a history of texts, each distinct text scanned once per rule version.

Every version of a text is addressed by its SHA-256. A ledger table holds, for each such
blob and rule version, the findings; a run scans only the pairs that the ledger lacks and
joins the findings back to every path that ever held the blob.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.llm.spans import SPAN, count_kind, find_spans, listed
from slabstack.session import run_folder
from slabstack.sources.lake import exists

KINDS = ("assign", "access", "hex")

_NAME = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]" \
        "|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
_INTRO = _NAME + r"""["']? *[:=] *["']?"""

_KEY_HEAD, _KEY_END = (f"-----{word} (?:[A-Z]+ )?PRIVATE KEY-----" for word in ("BEGIN", "END"))
#: What may stand between the lines of a key: blanks, line breaks (also written as \n), and marks of quoting or joining.
_KEY_GAP = r"""(?:\\[nr]|[\s"'>,+\\-])++"""
# Without an end line the key goes on through its headers and lines of base64; the last line may be short.
_KEY_LINES = (f"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info): *+[A-Za-z0-9,-]++)*+(?:{_KEY_GAP}[A-Za-z0-9+/]{{20,}}+=*+)++"
              f"(?:{_KEY_GAP}(?=[A-Za-z]*+[0-9+/=]|[A-Z]*+[a-z]++[A-Z])[A-Za-z0-9+/]++=*+(?![A-Za-z0-9]))?+")
PRIVATE_KEY = f"{_KEY_HEAD}(?:[^-]*+(?:-(?!----[^-])[^-]*+)*+{_KEY_END}|{_KEY_LINES})?+"

#: Rule name: its version, the pattern, a pattern that a match must satisfy as well, and a
#: cheap one that is in every text with a match. Raise a rule's version whenever its patterns change; old ledger rows then no longer count.
RULES = {
    "assign": (1, _INTRO + "[A-Za-z0-9+/_.=-]+", "^" + _INTRO + "[A-Za-z0-9+/_.=-]{12,}$", "[:=]"),
    "access": (1, "AKIA[A-Z0-9]{14,}+", None, "AKIA"),
    "hex": (1, "[0-9a-f]{16,}+", None, "[0-9a-f]{16}"),
    "private_key": (2, PRIVATE_KEY, None, "PRIVATE KEY"),
    "platform_token": (1, "(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+)",
                       None, "gh[pousr]_|xox[abprs]-"),
}
LEDGER_SCHEMA = f"blob binary, rule string, found array<{SPAN}>"


def _rule_id(kind: str) -> str:
    return f"{kind}@{RULES[kind][0]}"


def blob_address(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _scan(text: Column, missing: Column) -> Column:
    """``array<struct<rule,found>>``: what each of the missing rules finds in ``text``."""
    results = []
    for rank, (kind, (_, pattern, also, hint)) in enumerate(RULES.items()):
        def score(hit: Column, _: Column, also: str | None = also) -> Column:
            return F.lit(1.0) if also is None else F.when(hit.rlike(also), 1.0)
        results.append(F.when(F.array_contains(missing, _rule_id(kind)), F.struct(
            F.lit(_rule_id(kind)).alias("rule"),
            find_spans(text, kind, rank, pattern, score, text.rlike(hint)).alias("found"))))
    return F.array_compact(F.array(*results))


def extend_ledger(versions: DataFrame, ledger: str, text_column: str = "text") -> None:
    """Scan the blobs of ``versions`` for the rules that ``ledger`` lacks and append the findings.

    ``ledger`` is a folder of Parquet files, made on the first run. A blob held by many
    rows is scanned once. A run that stops early leaves the ledger as it was.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = versions.select(blob_address(text).alias("blob"), text.alias("text")) \
        .groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*(F.lit(_rule_id(kind)) for kind in RULES))
    if exists(spark, ledger):
        done = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                .groupBy("blob").agg(F.collect_set("rule").alias("done")))
        missing = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
        blobs = blobs.join(done, "blob", "left").withColumn("missing", missing).where(F.size("missing") > 0)
    else:
        blobs = blobs.withColumn("missing", wanted)
    (blobs.select("blob", F.inline(_scan(F.col("text"), F.col("missing"))))
     .write.mode("append").parquet(ledger))


def scan_history(versions: DataFrame, ledger: str, text_column: str = "text") -> DataFrame:
    """``versions`` with ``secrets``: the spans of its text by start, then by rule.

    The ledger is extended first. Null and empty texts have an empty array; repeated rows
    stay. A column of ``versions`` that is itself called ``secrets`` is replaced.
    """
    extend_ledger(versions, ledger, text_column)
    current = [_rule_id(kind) for kind in RULES]
    found = (versions.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where(F.col("rule").isin(current) & (F.size("found") > 0))
             .dropDuplicates(["blob", "rule"])
             .groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("_found")))
    ordered = F.array_sort("_found", lambda x, y: F.when(x["start"] != y["start"], x["start"] - y["start"])
                           .otherwise(x["rank"] - y["rank"]))
    return (versions.drop("secrets").withColumn("_blob", blob_address(F.col(text_column)))
            .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
            .withColumn("secrets", F.coalesce(ordered, F.array().cast(f"array<{SPAN}>")))
            .drop("_blob", "_found"))


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with ``mask`` in place of its ``secrets``, which are ordered by start.

    Secrets that overlap get one mask. The same characters elsewhere stay.
    """
    def cut(state: Column, secret: Column) -> Column:
        before = F.substring(text, state["at"] + 1, secret["start"] - state["at"])
        return F.struct(F.greatest(state["at"], secret["end"]).alias("at"), F.when(
            secret["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mask)))).otherwise(state["parts"]).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, start, cut, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts by kind and the positions of all secrets per document, from a new ledger."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    # the text itself is needed for the scan only, not beside its findings
    scanned = scan_history(docs, run_folder(spark, "secret-ledger")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    return scanned.select(
        "doc_id", *(count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
