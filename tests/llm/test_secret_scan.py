"""Test secret scanning against reference regexes. All keys, tokens and passwords are fake."""

import base64
import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitscore.llm.key_formats import detect_secret_format
from pitscore.llm.queries import secret_report
from pitscore.llm.secret_scan import find_secrets
from tests.llm.support import make_documents_df, get_physical_plan

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*numbers: int) -> bytes:
    return b"".join(encode_der(2, n.to_bytes(n.bit_length() // 8 + 1)) for n in numbers)


def encode_length_prefixed(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header: bytes, signature_bytes: int) -> str:
    parts = header, b'{"sub":"nobody"}', b"\xfe" * signature_bytes
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_FACTORS = 3**300, 5**200
RSA_KEY_DER = encode_der(
    0x30, integers(0, RSA_FACTORS[0] * RSA_FACTORS[1], 3, 7, *RSA_FACTORS, 1, 1, 1)
)
ENCRYPTED_PEM_HEADERS = (
    f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'E' * 32}\n\n"
)
SAMPLE_KEYS = {
    "rsa_private_key": RSA_KEY_DER,
    "dsa_private_key": encode_der(0x30, integers(0, *RSA_FACTORS, 2, 3, 4)),
    "ec_private_key": encode_der(0x30, integers(1), encode_der(4, b"\xee" * 48)),
    "pkcs8_private_key": encode_der(
        0x30,
        integers(0),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, b"\xee" * 32)),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2a"), ALGORITHM_IDENTIFIER),
        encode_der(4, b"\xee" * 64),
    ),
    "openssh_private_key": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_length_prefixed(b"none", b"none", b""),
        encode_length_prefixed(b"public", b"\xee" * 64),
    ),
}


@pytest.mark.parametrize(("name", "key"), SAMPLE_KEYS.items(), ids=list(SAMPLE_KEYS))
def test_detects_keys_in_any_encoding_unless_corrupted(name, key):
    escaped_pem = encode_pem(key).replace("\n", "\\n")
    for text in (
        b64(key),
        key.hex(),
        encode_pem(key),
        escaped_pem,
        b64(encode_pem(key).encode()),
    ):
        assert detect_secret_format(text) == name
    assert (
        detect_secret_format(b64(key[:-1]))
        is detect_secret_format(b64(key + b"\0"))
        is None
    )


@given(st.binary(max_size=80), st.integers(0, len(RSA_KEY_DER)), st.text())
def test_parsers_do_not_raise_on_arbitrary_input(noise, prefix_length, text):
    for candidate in (
        b64(RSA_KEY_DER[:prefix_length] + noise),
        text,
        f"Basic {text}",
        f"{b64(noise)}.e30.{text}",
    ):
        assert detect_secret_format(candidate) in (
            None,
            "rsa_private_key",
            "basic_login",
        )


def test_reports_only_structurally_valid_secrets(spark):
    cases = {
        encode_pem(RSA_KEY_DER): {("pem", "rsa_private_key")},
        b64(RSA_KEY_DER): {("encoded", "rsa_private_key")},
        encode_pem(
            encode_der(0x30, integers(0, 7**300, 3, 7, *RSA_FACTORS, 1, 1, 1))
        ): set(),
        encode_pem(
            encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, b"\xee" * 33)),
            "PUBLIC KEY",
        ): set(),
        make_jwt(b'{"alg":"HS256"}', 32): {("jwt", "signed_token")},
        make_jwt(b'{"alg":"RS256"}', 256): {("jwt", "signed_token")},
        make_jwt(b'{"alg":"HS256"}', 31): set(),
        make_jwt(b'{"typ":"JWT"}', 32): set(),
        f"Basic {b64(b'nobody:nothing')}": {("basic", "basic_login")},
        encode_pem(b"\xee" * 96).replace("\n", ENCRYPTED_PEM_HEADERS, 1): {
            ("pem", "encrypted_private_key")
        },
        encode_pem(b"\xee" * 95).replace("\n", ENCRYPTED_PEM_HEADERS, 1): set(),
        "Basic arithmetic": set(),
        "Q" * 90: set(),
    }
    rows = sorted(
        find_secrets(
            make_documents_df(spark, [f"é {text} é" for text in cases])
        ).collect()
    )
    assert [{(s.kind, s.structure) for s in row.secret_spans} for row in rows] == [
        *cases.values()
    ]
    assert rows[0].redacted_text == "é [PEM] é"


def test_report_matches_reference_regexes_on_secret_dense_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY=",
        'passwd": "',
        "ſecret=",
        "AKIA",
        "0123ABCD",
        "deadbeef",
    ]
    fragments += "😀 =:'\n.x"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    make_documents_df(spark, [None, *texts]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = secret_report(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(report_df)
    for row, text in zip(sorted(report_df.collect()), ["", *texts], strict=True):
        spans = sorted(
            (m.start(), rule_index, kind, m.end())
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for m in re.finditer(pattern, text)
            if len(m[group]) >= min_length
        )
        expected_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ), text
        assert set(expected_spans) <= set(row.spans.split(","))


def test_handles_edge_case_rows(spark):
    adversarial_texts = [
        "eyJ" * 200_000,
        "-----BEGIN A-----" * 50_000,
        "token" + " " * 500_000,
    ]
    adversarial_texts.append("f" * 500_000)
    docs_df = make_documents_df(
        spark, [None, "", *adversarial_texts, (None, "a" * 16), (None, "a" * 16)]
    )
    result_df = find_secrets(docs_df.selectExpr("*", "0 AS secret_spans", "1 AS kind"))
    actual = result_df.selectExpr(
        "size(secret_spans)", "redacted_text <=> text", "kind"
    ).collect()
    assert actual == [(n, n == 0, 1) for n in (0, 0, 0, 0, 0, 1, 1, 1)]
    assert find_secrets(docs_df.limit(0)).collect() == []
