"""Detect private keys and signed tokens in short strings by validating their decoded structure."""

import base64
import json
import re

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature length in bytes per JWS algorithm (RFC 7518, 8037). For RSA it depends on the key size.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
    "EdDSA": 64,
}
_PEM_ARMOUR_PATTERN = re.compile(r"-----[A-Z0-9 ]+-----|\\[rn]|\s")
# Header of a PEM-encrypted key (RFC 1421). The initialization vector is one cipher block long.
_CIPHER_HEADER_PATTERN = re.compile(r"DEK-Info: [\w-]+,((?:[0-9A-F]{16}){1,2})\b")
_BASIC_AUTH_PATTERN = re.compile(rb"[!-9;-~]+:[ -~]+")


def detect_secret_format(candidate: str, max_depth: int = 3) -> str | None:
    """Return the type of secret in ``candidate``, decoding up to ``max_depth`` base64 or hex layers.

    Returns None for public keys, certificates, digests, and truncated or corrupt keys.
    """
    if candidate.startswith("Basic "):
        return (
            "basic_login"
            if _BASIC_AUTH_PATTERN.fullmatch(_decode_base64(candidate[6:]))
            else None
        )
    if header := _CIPHER_HEADER_PATTERN.search(candidate):
        ciphertext = _decode_base64(
            _PEM_ARMOUR_PATTERN.sub("", candidate[header.end() :])
        )
        is_block_aligned = ciphertext and 2 * len(ciphertext) % len(header[1]) == 0
        return "encrypted_private_key" if is_block_aligned else None
    body = _PEM_ARMOUR_PATTERN.sub("", candidate)
    if body.count(".") == 2:
        return "signed_token" if _is_signed_jwt(body) else None
    try:
        data = bytes.fromhex(body)
    except ValueError:
        data = _decode_base64(body)
    key_format = _detect_der_key(data) or _detect_openssh_key(data)
    if key_format is None and max_depth > 1 and data and data.isascii():
        return detect_secret_format(data.decode(), max_depth - 1)
    return key_format


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Invalid input returns empty bytes."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def _is_signed_jwt(token: str) -> bool:
    header, claims, signature = map(_decode_base64, token.split("."))
    try:
        algorithm = str(json.loads(header)["alg"])
        json.loads(claims)
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    if re.fullmatch("[RP]S(256|384|512)", algorithm):
        return len(signature) >= 128 and len(signature) % 64 == 0
    return len(signature) == _SIGNATURE_BYTES.get(algorithm)


def _parse_der_fields(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse consecutive DER values into their tags and contents.

    Returns empty lists unless the values span ``data`` exactly.
    """
    tags, contents, offset = [], [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length > 0x7F:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
        tags.append(tag)
        contents.append(data[offset : offset + length])
        offset += length
    return (tags, contents) if offset == len(data) else ([], [])


def _detect_der_key(data: bytes) -> str | None:
    outer_tags, outer_contents = _parse_der_fields(data)
    if outer_tags != [_SEQUENCE]:
        return None
    tags, contents = _parse_der_fields(outer_contents[0])

    def parse_algorithm_tags(field_idx: int) -> list[int]:
        return _parse_der_fields(contents[field_idx])[0]

    if tags == [_SEQUENCE, _OCTETS] and parse_algorithm_tags(0) == [
        _OBJECT_ID,
        _SEQUENCE,
    ]:
        return "encrypted_private_key"
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[1:3] == [_SEQUENCE, _OCTETS] and parse_algorithm_tags(1)[:1] == [
        _OBJECT_ID
    ]:
        return "pkcs8_private_key"
    if tags[1:9] == [_INTEGER] * 8:
        modulus, _, _, prime1, prime2 = map(int.from_bytes, contents[1:6])
        return (
            "rsa_private_key"
            if prime1 * prime2 > 1 and modulus % (prime1 * prime2) == 0
            else None
        )
    if tags[1:] == [_INTEGER] * 5:
        return "dsa_private_key"
    if tags[1:2] == [_OCTETS] and 20 <= len(contents[1]) <= 66:
        return "ec_private_key"
    return None


def _detect_openssh_key(data: bytes) -> str | None:
    """Detect an OpenSSH private key by its binary layout.

    The magic bytes must be followed by three length-prefixed strings, a key count of one, and the
    public and private key sections.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    if not data.startswith(_OPENSSH_MAGIC):
        return None
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    is_well_formed = int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)
    return "openssh_private_key" if is_well_formed else None
