"""Secret scanning over a ledger of content addresses.

Texts are addressed by the SHA-256 of their content.  The ledger, a Parquet
table, records for every address and rule version which spans were found, so
a later scan only reads texts whose address and rule version are new, and one
copy of each.  Findings are joined back to every document that holds the text.

Null texts count as empty.  Spans are in code points, the end exclusive.  Only
the key and text columns are read.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.latest import first_per_key
from tabforge.sources.sinks import path_exists

# Kind -> pattern, least length of the value, group that holds the value.
RULES = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
    "github": (r"\bgh[pousr]_[A-Za-z0-9]{36,}", 40, 0),
    "jwt": (r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 20, 0),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
                    r"-----END [A-Z ]*PRIVATE KEY-----", 40, 0),
    "url_login": (r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:([^\s/@]+)@", 3, 1),
}
KINDS = list(RULES)
RULE_VERSION = 2
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value_start:int,value_end:int>>"
LEDGER_TYPE = f"blob string, rule_version int, spans {SPAN_TYPE}"


def find_secrets(text: str) -> list[tuple[str, int, int, int, int]]:
    """All spans of a text, by start and then by the order of the kinds."""
    found = []
    for rank, (kind, (pattern, least, group)) in enumerate(RULES.items()):
        for m in re.finditer(pattern, text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, (kind, *m.span(), *m.span(group))))
    return [span for _, _, span in sorted(found)]


def _spans(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "value_start", "value_end")
    return pd.Series([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts])


def scan_secrets(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
                 rule_version: int = RULE_VERSION) -> DataFrame:
    """Scan what the ledger at path ``ledger`` lacks, record it there, and return one row
    per document: the key, ``blob`` (its address) and ``spans`` (an empty array if none).

    An interrupted scan leaves the ledger without that scan's rows or with all of them.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    addressed = docs.select(F.col(key), body.alias("_text"), F.sha2(body, 256).alias("blob"))
    addresses = addressed.select(key, "blob")
    owners = addresses.groupBy("blob").agg(F.min(key).alias("_owner"))
    if path_exists(spark, ledger):
        known = (spark.read.schema(LEDGER_TYPE).parquet(ledger)
                 .where(F.col("rule_version") == rule_version).select("blob"))
        owners = owners.join(known, "blob", "left_anti")
    # Joined on the key as well as the address: copies of one text stay spread over the tasks.
    unseen = addressed.join(
        owners.withColumnRenamed("blob", "_blob"),
        F.col(key).eqNullSafe(F.col("_owner")) & (F.col("blob") == F.col("_blob")), "left_semi")
    (unseen.select("blob", F.lit(rule_version).alias("rule_version"), F.pandas_udf(_spans, SPAN_TYPE)("_text").alias("spans"))
     .write.mode("append").parquet(ledger))
    findings = (spark.read.schema(LEDGER_TYPE).parquet(ledger)
                .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
                .select("blob", "spans").dropDuplicates(["blob"]))
    return (addresses.join(findings, "blob", "left")
            .select(key, "blob", F.coalesce("spans", F.array().cast(SPAN_TYPE)).alias("spans")))


def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        if text is None or found is None:
            out.append(text)
            continue
        parts, end = [], 0
        for start, stop in sorted((s["value_start"], s["value_end"]) for s in found):
            if start >= end:
                parts += [text[end:start], "[secret]"]
            end = max(end, stop)
        out.append("".join(parts) + text[end:])
    return pd.Series(out, dtype=object)


def mask_secrets(text: str, spans: str) -> Column:
    """The text with the secret values of its spans replaced by ``[secret]``."""
    return F.pandas_udf(_masked, "string")(text, spans)
