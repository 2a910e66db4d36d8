"""Replace PII with format-preserving pseudonyms.

Each pseudonym is a keyed permutation of the original value, so equal values remain linkable across
documents and distinct values never collide, without a shuffle or a lookup table. Anyone with the
secret can reverse the mapping: this is pseudonymisation, not anonymisation. Names and street
addresses are not detected.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from obsforge.llm.cluster import repartition_if_small, ship_package
from obsforge.llm.feistel import Feistel
from obsforge.llm.personal_formats import PII_FORMATS
from obsforge.llm.texts import to_python_strings

# Every PII format contains a digit or "@", and none spans multiple lines.
_PII_PREFILTER = re.compile("[0-9@]")
_FINDING_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "findings": pa.list_(_FINDING_TYPE)})
_RESULT_DDL = (
    "text string, findings array<struct<kind: string, start: long, end: long>>"
)


def replace_pii(text: str, cipher: Feistel) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace valid PII and return the new text and (kind, start, end) findings in code points."""
    lines, findings, offset = text.split("\n"), [], 0
    for line_idx, line in enumerate(lines):
        if _PII_PREFILTER.search(line):
            characters = list(line)
            is_replaced = bytearray(len(line))
            for kind, pattern, replace in PII_FORMATS:
                position = 0
                while match := pattern.search(line, position):
                    (start, end), position = match.span(1), match.start() + 1
                    if not any(is_replaced[start:end]) and (
                        pseudonym := replace(match[1], cipher)
                    ):
                        characters[start:end], is_replaced[start:end] = (
                            pseudonym,
                            b"\1" * (end - start),
                        )
                        findings.append((kind, offset + start, offset + end))
                        position = end
            lines[line_idx] = "".join(characters)
        offset += len(line) + 1
    return "\n".join(lines), sorted(findings, key=lambda finding: finding[1])


def pseudonymise_column(
    spark: SparkSession, text: Column, secret: bytes, restore: bool = False
) -> Column:
    """Return a struct of the pseudonymised `text` and its `findings` (`kind`, `start`, `end`).

    Replaces email local parts, access tokens, phone numbers, IP addresses, valid dates, and card
    numbers, IBANs and SSNs that pass validation. The full text is scanned and its length is
    preserved. Null text stays null and has no findings. Set `restore` to recover the original
    values from pseudonyms generated with the same secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    ship_package(spark)
    cipher = Feistel(secret, backwards=restore)
    text = text.cast("string")

    @arrow_udf(_RESULT_DDL)
    def replace_values(texts: pa.Array) -> pa.Array:
        results = (replace_pii(value, cipher) for value in to_python_strings(texts))
        return pa.array(
            [
                (new_text if findings else None, findings)
                for new_text, findings in results
            ],
            _RESULT_TYPE,
        )

    # Send only texts that may contain PII to Python, and return only modified texts to the JVM.
    result = replace_values(when(text.rlike(_PII_PREFILTER.pattern), text))
    return result.withField("text", coalesce(result["text"], text))


def pseudonymise(
    documents: DataFrame, secret: bytes, restore: bool = False
) -> DataFrame:
    """Apply `pseudonymise_column` to `text`, preserving duplicate rows and all other columns."""
    rewritten = pseudonymise_column(
        documents.sparkSession, col("text"), secret, restore
    )
    return repartition_if_small(documents).withColumn("text", rewritten["text"])
