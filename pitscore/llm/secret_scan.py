"""Secret scanning: find candidates by regex, then validate them by decoding their structure."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pitscore.llm.frames import temp_column_name
from pitscore.llm.key_formats import detect_secret_format
from pitscore.llm.spans import find_matches, redact


@dataclass(frozen=True)
class SecretDetector:
    """A regex detector for one kind of secret. The reported span is the full ``pattern`` match.

    The secret value is capture group ``group`` and must have at least ``shortest`` characters.
    ``opaque`` secrets are random strings with no structure, so they need not pass validation.
    """

    kind: str
    pattern: str
    opaque: bool = False
    group: int = 0
    shortest: int = 1

    def candidates(self, text: Column, order: int) -> Column:
        def build_candidate(match: Column) -> Column:
            full_match = match["value"]
            secret = (
                regexp_extract(full_match, self.pattern, self.group)
                if self.group
                else full_match
            )
            return struct(
                match["start"].alias("start"),
                lit(order).alias("order"),
                match["end"].alias("end"),
                lit(self.kind).alias("kind"),
                lit(self.opaque).alias("opaque"),
                secret.alias("secret"),
            )

        all_candidates = transform(find_matches(text, self.pattern), build_candidate)
        return F.filter(
            all_candidates,
            lambda candidate: length(candidate["secret"]) >= self.shortest,
        )


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)""",
        opaque=True,
        group=1,
        shortest=12,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{14,}", opaque=True),
    SecretDetector("hex", r"[0-9a-f]{16,}", opaque=True),
    SecretDetector(
        "pem",
        r"-----BEGIN [\w ]++-----(?:[\w\s\\+/=:,]++|-(?!-))++-----END [\w ]++-----",
    ),
    SecretDetector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]++\.[\w-]++\.[\w-]++"),
    SecretDetector("basic", r"Basic [A-Za-z0-9+/]{8,}+={0,2}"),
    SecretDetector("encoded", r"(?<![\w+/-])[\w+/-]{60,}+={0,2}"),
)


def _detect_secret_formats(secrets: pa.Array) -> pa.Array:
    formats = [
        [detect_secret_format(secret) for secret in row] for row in secrets.to_pylist()
    ]
    return pa.array(formats, pa.list_(pa.string()))


def find_secrets(
    docs: DataFrame, detectors: Sequence[SecretDetector] = DETECTORS
) -> DataFrame:
    """Scan ``text`` for secrets and add ``secret_spans`` and ``redacted_text`` columns.

    Regex matching runs in the JVM; only candidates are sent to Python for decoding and parsing.
    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and the validated
    ``structure``, which can be null only for opaque kinds. Spans are sorted by start offset, then
    by detector order. Spans of different kinds may overlap.

    Rows are scanned independently from ``text`` alone, without a shuffle, so duplicate rows get
    the same result. Null and empty texts have no spans and are unchanged, and long texts are not
    truncated. Existing columns with these names are overwritten. Empty input gives empty output.
    """

    def to_span_if_valid(candidate: Column, structure: Column) -> Column:
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        span = struct(*fields, structure.alias("structure"))
        return when(candidate["opaque"] | structure.isNotNull(), span)

    text = col("text")
    candidates_col = temp_column_name()
    candidates = concat(
        *(detector.candidates(text, order) for order, detector in enumerate(detectors))
    )
    structures = arrow_udf(_detect_secret_formats, "array<string>")(
        col(candidates_col)["secret"]
    )
    return (
        docs.withColumn(candidates_col, sort_array(candidates))
        .withColumn(
            "secret_spans",
            array_compact(zip_with(candidates_col, structures, to_span_if_valid)),
        )
        .withColumn("redacted_text", redact(text, col("secret_spans")))
        .drop(candidates_col)
    )
