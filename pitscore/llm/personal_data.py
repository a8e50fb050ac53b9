"""PII detection using only native Spark expressions: regexes, checksums and context words."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    exists,
    forall,
    least,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from pitscore.llm.spans import find_matches, redact

CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Return whether the value's digit count is in range and its Luhn checksum is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), weight_digit
    )
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    has_valid_length = F.length(_extract_digits(value)).between(min_digits, max_digits)
    return when(has_valid_length, total % 10 == 0).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Return whether the value passes the IBAN mod-97 check.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder
    must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return (F.length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*(1?\d?\d|2[0-4]\d|25[0-5])$"),
    )


@dataclass(frozen=True)
class PiiRecognizer:
    """Detects one kind of PII.

    ``pattern`` finds candidate spans and runs only on texts containing a character from ``needs``.
    ``confirm`` validates each candidate. The base ``score`` is raised if a context word from
    ``cues`` appears nearby, and lowered if a negative context word from ``doubts`` does.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    cues: str
    doubts: str
    confirm: Callable[[Column], Column] = lambda value: lit(True)

    def spans(self, text: Column) -> Column:
        def to_scored_span(match: Column) -> Column:
            def has_context(words: str) -> Column:
                return (
                    match["context"]
                    .rlike(rf"(?iU)\b({'|'.join(words.split())})\b")
                    .cast("int")
                )

            score = (
                self.score
                + CONTEXT_BONUS * has_context(self.cues)
                - NEGATIVE_CONTEXT_PENALTY * has_context(self.doubts)
            )
            return struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.round(least(score, lit(1.0)), 2).alias("score"),
            )

        valid_matches = F.filter(
            find_matches(text, self.pattern), lambda match: self.confirm(match["value"])
        )
        has_required_char = exists(
            lit(list(self.needs)), lambda character: text.contains(character)
        )
        return when(
            has_required_char, transform(valid_matches, to_scored_span)
        ).otherwise(array())


_DIGITS = "0123456789"
# Context words in English, German, French and Spanish.
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex diners karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil"
)
_NUMBER_NEGATIVE_CONTEXT_WORDS = (
    "order invoice serial tracking isbn part sku rechnung facture factura"
)

# Countries whose IBAN ends in a full group of four, keyed by IBAN length (ISO 13616). Only the
# length distinguishes the end of such an IBAN from a short word or amount that follows it.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_FULL_GROUPS_PATTERN = "|".join(
    rf"(?<=(?:{countries})\d\d)(?: ?[A-Z\d]{{4}}){{{length // 4 - 1}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_GENERIC_GROUPS_PATTERN = r"(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"

# Quantifiers are possessive and anchored to the start of a run, so matching takes linear time and
# cannot overflow the stack on long runs. Recognizers with a base score below 0.5 only report
# matches that have a context word nearby.
RECOGNIZERS = (
    PiiRecognizer(
        kind="email",
        pattern=r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        score=0.85,
        cues="email mail contact write kontakt courriel correo",
        doubts="ssh git clone",
    ),
    PiiRecognizer(
        kind="ip",
        pattern=r"(?<!\d)\d++\.\d++\.\d++\.\d++",
        needs=_DIGITS,
        score=0.7,
        cues="ip address host server client login adresse dirección",
        doubts="version release build section",
        confirm=_has_valid_octets,
    ),
    PiiRecognizer(
        kind="card",
        pattern=r"\d(?:[ -]?\d){15,}+",
        needs=_DIGITS,
        score=0.8,
        cues=_CARD_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT_WORDS,
        confirm=lambda value: passes_luhn(value, 16, 19),
    ),
    PiiRecognizer(
        kind="phone",
        pattern=r"\+\d[ ().\d-]+\d",
        needs="+",
        score=0.7,
        cues=_PHONE_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT_WORDS,
        confirm=lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    PiiRecognizer(
        kind="iban",
        pattern=rf"\b[A-Z][A-Z]\d\d(?:{_IBAN_FULL_GROUPS_PATTERN}|{_IBAN_GENERIC_GROUPS_PATTERN})\b",
        needs=_DIGITS,
        score=0.65,
        cues="iban account bank transfer konto compte virement cuenta",
        doubts="token key hash checksum commit",
        confirm=passes_mod_97,
    ),
    PiiRecognizer(
        kind="short_card",
        pattern=r"(?<![\w+])(?<!\d[ -])[3-6](?:[ -]?\d){12,}+(?!\w)",
        needs=_DIGITS,
        score=0.4,
        cues=_CARD_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT_WORDS,
        confirm=lambda value: passes_luhn(value, 13, 15),
    ),
    # A card number immediately followed by its expiry date or security code.
    PiiRecognizer(
        kind="leading_card",
        pattern=r"(?<![\w+])(?<!\d[ -])(?:3[47](?:[ -]?\d){13}|[2-6](?:[ -]?\d){15})(?=[ -]\d)",
        needs=_DIGITS,
        score=0.4,
        cues=_CARD_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT_WORDS,
        confirm=lambda value: passes_luhn(value, 15, 16),
    ),
    PiiRecognizer(
        kind="ssn",
        pattern=r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        needs="-",
        score=0.3,
        cues="ssn social security taxpayer",
        doubts=_NUMBER_NEGATIVE_CONTEXT_WORDS,
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiRecognizer(
        kind="local_phone",
        pattern=r"(?<![\w+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])",
        needs=_DIGITS,
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect PII in ``text`` and add the ``personal_spans`` and ``redacted_text`` columns.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``score``. Spans
    are ordered by recognizer, then by start; spans of different kinds may overlap.

    Rows are processed independently with no shuffle, so duplicate rows get the same result and
    other columns have no effect. A null or empty text has no spans and is left unchanged, and long
    texts are not truncated. Existing output columns are overwritten. Empty input produces empty
    output.
    """
    text = col("text")
    candidate_spans = concat(*(recognizer.spans(text) for recognizer in recognizers))
    spans_df = docs.withColumn(
        "personal_spans", F.filter(candidate_spans, lambda s: s["score"] >= min_score)
    )
    return spans_df.withColumn("redacted_text", redact(text, col("personal_spans")))
