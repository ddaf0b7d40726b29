"""Validate that decoded bytes are a private key or a signed token by parsing their structure.

A structure is valid only if all its nested lengths add up exactly. Certificates and public keys are not secrets.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Sequence

# The DER tag sequence of each private-key structure (RFC 8017, 5915, 5958 and 7292, and OpenSSL's DSA).
_RSA_FIELDS = re.compile(rb"\x02{9}\x30?")
_DSA_FIELDS = re.compile(rb"\x02{6}")
_EC_FIELDS = re.compile(rb"\x02\x04\xa0?\xa1?")
_PKCS8_FIELDS = re.compile(rb"\x02\x30\x04\xa0?\x81?")
_ENCRYPTED_PKCS8_FIELDS = re.compile(rb"\x30\x04")
_PKCS12_FIELDS = re.compile(rb"\x02\x30\x30?")

# OID prefixes of the PKCS #5 and #12 password-based encryption schemes and the PKCS #7 content types.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_CONTENT_TYPE_OID_PREFIX = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5

# Signature lengths in bytes for each JWS algorithm (RFC 7518, 8037 and 8812). RSA signatures match the key size.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049, 64)
    ),
}


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_key_kind(data: bytes) -> str | None:
    """Return the kind of private key encoded in ``data``, or ``None`` if it is not a private key."""
    for detector in (
        _detect_der_key,
        _detect_openssh_key,
        _detect_pgp_key,
        _detect_json_key,
    ):
        try:
            if kind := detector(data):
                return kind
        except _MalformedKeyError:
            continue
    return None


def count_token_segments(segments: Sequence[str]) -> int:
    """Given three or more segments, return how many form a token: 3 if signed (JWS), 5 if encrypted (JWE), else 0."""
    header = _parse_json_object(decode_base64(segments[0]))
    algorithm = header.get("alg")
    if not isinstance(algorithm, str):
        return 0
    if "enc" in header:
        sizes = [len(decode_base64(segment)) for segment in segments[2:5]]
        return (
            5
            if len(sizes) == 3
            and sizes[0] in (12, 16)
            and sizes[1]
            and sizes[2] in (16, 24, 32)
            else 0
        )
    return (
        3
        if len(decode_base64(segments[2])) in _SIGNATURE_BYTES.get(algorithm, ())
        else 0
    )


class _MalformedKeyError(Exception):
    """Raised when a length field exceeds the available data or an encoding is not one that keys use."""


class _ByteReader:
    def __init__(self, data: bytes):
        self._data, self._position = data, 0

    def __bool__(self) -> bool:
        return self._position < len(self._data)

    def take(self, n_bytes: int) -> bytes:
        start, self._position = self._position, self._position + n_bytes
        if self._position > len(self._data):
            raise _MalformedKeyError
        return self._data[start : self._position]

    def number(self, n_bytes: int = 1) -> int:
        return int.from_bytes(self.take(n_bytes), "big")


def _parse_der_fields(data: bytes) -> tuple[bytes, list[bytes]]:
    """Return the tags and contents of consecutive DER elements, which must consume ``data`` exactly."""
    reader = _ByteReader(data)
    tags = bytearray()
    contents = []
    while reader:
        tags.append(reader.number())
        length = reader.number()
        if length == 0x80 or length > 0x84:
            raise _MalformedKeyError
        contents.append(
            reader.take(length if length < 0x80 else reader.number(length - 0x80))
        )
    return bytes(tags), contents


def _parse_der_oid(sequence: bytes) -> bytes:
    tags, contents = _parse_der_fields(sequence)
    if not tags.startswith(b"\x06"):
        raise _MalformedKeyError
    return contents[0]


def _detect_der_key(data: bytes, wrapped: bool = False) -> str | None:
    if not data.startswith(b"\x30") or len(outer := _parse_der_fields(data)[1]) != 1:
        return None
    tags, fields = _parse_der_fields(outer[0])
    integers = [int.from_bytes(field, "big") for field in fields]
    if _RSA_FIELDS.fullmatch(tags):
        version, modulus, _, _, p, q = integers[:6]
        return (
            "rsa_key"
            if version <= 1 and min(modulus, p, q) > 1 and modulus % (p * q) == 0
            else None
        )
    if _DSA_FIELDS.fullmatch(tags):
        version, p, q = integers[:3]
        return "dsa_key" if version == 0 and p > q > 1 and (p - 1) % q == 0 else None
    if _EC_FIELDS.fullmatch(tags):
        return "ec_key" if integers[0] == 1 and 20 <= len(fields[1]) <= 72 else None
    if (
        _PKCS8_FIELDS.fullmatch(tags)
        and not wrapped
        and integers[0] <= 1
        and _parse_der_oid(fields[1])
    ):
        # PKCS #8 wraps either one of the structures above or a raw integer (DSA) or octet string (Ed25519).
        is_raw_key = (
            _parse_der_fields(fields[2])[0] in (b"\x02", b"\x04")
            and len(fields[2]) >= 20
        )
        return (
            "pkcs8_key"
            if is_raw_key or _detect_der_key(fields[2], wrapped=True)
            else None
        )
    if _ENCRYPTED_PKCS8_FIELDS.fullmatch(tags) and _parse_der_oid(fields[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    if (
        _PKCS12_FIELDS.fullmatch(tags)
        and integers[0] == 3
        and _parse_der_oid(fields[1]).startswith(_CONTENT_TYPE_OID_PREFIX)
    ):
        return "key_store"
    return None


def _detect_openssh_key(data: bytes) -> str | None:
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    reader = _ByteReader(data[len(_OPENSSH_MAGIC) :])
    cipher, _, _ = (reader.take(reader.number(4)) for _ in range(3))
    *public_keys, private_section = (
        reader.take(reader.number(4)) for _ in range(reader.number(4) + 1)
    )
    # The private section starts with two identical check integers, which can only be compared if it is unencrypted.
    is_valid = len(private_section) >= 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return "openssh_key" if public_keys and is_valid and not reader else None


def _detect_pgp_key(data: bytes) -> str | None:
    reader = _ByteReader(data)
    tag, body = _read_pgp_packet(reader)
    if tag != _PGP_SECRET_KEY_TAG or len(body) < 32 or body[0] not in (4, 5, 6):
        return None
    while reader:
        _read_pgp_packet(reader)
    return "pgp_key"


def _read_pgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    """Read the next packet's tag and body, in either the legacy or the current packet format of RFC 9580."""
    header = reader.number()
    if header < 0x80:
        raise _MalformedKeyError
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number()
    if length >= 192:
        length = (
            reader.number(4)
            if length == 255
            else (length - 192) * 256 + reader.number() + 192
        )
    return header & 0x3F, reader.take(length)


def _detect_json_key(data: bytes) -> str | None:
    jwk = _parse_json_object(data)
    key_material = jwk.get("d", jwk.get("k"))
    return (
        "json_key"
        if "kty" in jwk
        and isinstance(key_material, str)
        and len(decode_base64(key_material)) >= 16
        else None
    )


def _parse_json_object(data: bytes) -> dict:
    try:
        return json.loads(data) if data.startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}
