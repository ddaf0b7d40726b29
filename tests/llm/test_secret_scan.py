"""All keys, tokens and passwords in this module are fake test data and grant no access."""

import base64
import hashlib
import json
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import jobs
from slotcast.llm.key_formats import detect_key_kind
from slotcast.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.made_up_texts import (
    create_documents_df,
    collect_sorted,
    edge_case_and_sample_texts,
    write_documents,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def encode_der(tag, *contents):
    content = b"".join(contents)
    return (
        bytes(
            [tag, len(content)]
            if len(content) < 128
            else [tag, 0x82, *divmod(len(content), 256)]
        )
        + content
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    )


def encode_algorithm_id(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def url_safe(data):
    return (
        base64.urlsafe_b64encode(
            data if isinstance(data, bytes) else json.dumps(data).encode()
        )
        .decode()
        .rstrip("=")
    )


def make_jwt(*parts):
    return ".".join(map(url_safe, parts))


def encode_pem(data, label="PRIVATE KEY", headers="", trailer=""):
    return f"-----BEGIN {label}-----\n{headers}{base64.encodebytes(data).decode()}{trailer}-----END {label}-----"


RANDOM_BYTES = hashlib.sha512(b"made up").digest()
P, Q = 2**521 - 1, 2**607 - 1
RSA_KEY = encode_der(0x30, integers(0, P * Q, 65537, 3**600, P, Q, 5, 7, 11))
KEYS = [
    ("rsa_key", RSA_KEY),
    ("dsa_key", encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 5))),
    (
        "ec_key",
        encode_der(
            0x30,
            integers(1),
            encode_der(4, RANDOM_BYTES[:32]),
            encode_der(0xA0, encode_der(6, bytes.fromhex("2a8648ce3d030107"))),
        ),
    ),
    (
        "pkcs8_key",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_id("2a864886f70d010101"),
            encode_der(4, RSA_KEY),
        ),
    ),
    (
        "pkcs8_key",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_id("2b6570"),
            encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
        ),
    ),
    (
        "encrypted_key",
        encode_der(
            0x30, encode_algorithm_id("2a864886f70d01050d"), encode_der(4, RANDOM_BYTES)
        ),
    ),
    (
        "key_store",
        encode_der(
            0x30,
            integers(3),
            encode_algorithm_id("2a864886f70d010701"),
            encode_der(0x30, RANDOM_BYTES),
        ),
    ),
    (
        "openssh_key",
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"aes", b"kdf", b"")
        + b"\0\0\0\1"
        + encode_ssh_strings(b"pub", RANDOM_BYTES),
    ),
    ("pgp_key", b"\x94\x41\x04" + RANDOM_BYTES + b"\xcd\x04name"),
    ("json_key", json.dumps({"kty": "oct", "k": url_safe(RANDOM_BYTES)}).encode()),
]
SIGNED_JWT = make_jwt({"alg": "HS256"}, {"sub": "nobody"}, RANDOM_BYTES[:32])
CONFIRMED_SECRETS = [
    *((kind, encode_pem(key)) for kind, key in KEYS),
    *((kind, base64.b64encode(key).decode()) for kind, key in KEYS),
    *((kind, key.hex().upper()) for kind, key in KEYS),
    ("rsa_key", encode_pem(RSA_KEY).replace("\n", "\\n")),
    ("rsa_key", base64.encodebytes(RSA_KEY).decode().strip()),
    (
        "pgp_key",
        encode_pem(
            KEYS[-2][1], "PGP PRIVATE KEY BLOCK", "Comment: made-up\n\n", "=AAAA\n"
        ),
    ),
    (
        "encrypted_key",
        encode_pem(
            RANDOM_BYTES,
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n",
        ),
    ),
    ("signed_token", SIGNED_JWT),
    ("signed_token", make_jwt({"alg": "RS256"}, {}, RANDOM_BYTES * 4)),
    (
        "encrypted_token",
        make_jwt(
            {"alg": "dir", "enc": "A128GCM"},
            b"",
            RANDOM_BYTES[:12],
            RANDOM_BYTES,
            RANDOM_BYTES[:16],
        ),
    ),
    ("encoded", url_safe(b"password = made-up-value")),
    ("encoded", url_safe(url_safe(ACCESS_ID.encode()).encode())),
]
FALSE_POSITIVE_CASES = [
    encode_pem(RANDOM_BYTES),
    encode_pem(RSA_KEY[:-1]),
    encode_pem(RSA_KEY + b"\0"),
    encode_pem(encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))),
    encode_pem(
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_id("2a864886f70d010101"),
            encode_der(4, RSA_KEY[:-9]),
        )
    ),
    encode_pem(
        encode_der(
            0x30, encode_algorithm_id("2a864886f70d010101"), encode_der(3, RANDOM_BYTES)
        ),
        "PUBLIC KEY",
    ),
    "-----BEGIN PRIVATE KEY-----\nyour key here, é\n-----END PRIVATE KEY-----",
    make_jwt({"alg": "HS256"}, {}, RANDOM_BYTES[:31]),
    make_jwt({"alg": "none"}, {}, b""),
    make_jwt({"alg": ["HS256"]}, {}, RANDOM_BYTES[:32]),
    url_safe(b"An ordinary sentence, merely encoded."),
    url_safe(b'{"a":' * 5000),
    "Basic knowledge of Donaudampfschifffahrtsgesellschaft",
    "-----BEGIN A-----" * 20_000 + "ey" * 100_000,
]


def find_confirmed_spans(text):
    return [
        span
        for span in find_secrets(pa.array([text]))[0]
        if span.kind not in PATTERN_KINDS
    ]


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "x.y",
        "🚧",
        "\n",
    ]
    texts = edge_case_and_sample_texts() + [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ]
    actual = collect_sorted(jobs.secret_report(spark, write_documents(tmp_path, texts)))
    for row, text in zip(actual, texts, strict=True):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span[2] for span in spans]
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in PATTERN_KINDS
        ] == expected_spans


@pytest.mark.parametrize(
    ("kind", "secret"), CONFIRMED_SECRETS, ids=[kind for kind, _ in CONFIRMED_SECRETS]
)
@pytest.mark.parametrize("after", [". Next", "\nNext line"], ids=["sentence", "line"])
def test_reports_exact_span_of_well_formed_secret(kind, secret, after):
    assert find_confirmed_spans(f"🚧 {secret}{after}") == [(kind, 2, 2 + len(secret))]


def test_assignment_span_covers_name_and_value_and_allows_nested_secret():
    spans = find_secrets(pa.array([f"é my_Token: '{ACCESS_ID}' secret=short"]))
    assert spans == [[("assign", 5, 33), ("access", 13, 33)]]


def test_detects_basic_auth_and_key_adjacent_to_base64_line():
    assert find_confirmed_spans(
        f"Authorization: Basic {url_safe(b'nobody:made-up!')}"
    ) == [("login", 21, 41)]
    assert [
        span.kind
        for span in find_confirmed_spans(
            f"{url_safe(RANDOM_BYTES)}\n{url_safe(RSA_KEY)}"
        )
    ] == ["rsa_key"]


@pytest.mark.parametrize(
    "text", FALSE_POSITIVE_CASES, ids=range(len(FALSE_POSITIVE_CASES))
)
def test_does_not_report_false_positives(text):
    assert find_confirmed_spans(text) == []


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.sampled_from(KEYS), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_key_is_detected_as_original_kind_or_none(
    kind_and_key, position, replacement
):
    kind, key = kind_and_key
    assert detect_key_kind(key[:position] + replacement + key[position + 1 :]) in (
        kind,
        None,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        None: None,
        "nothing here": "nothing here",
        f'é token = "{"ab12" * 10}" and {ACCESS_ID}': 'é token = "[REDACTED]" and [REDACTED]',
        f"{encode_pem(RSA_KEY)}\nsecret: {SIGNED_JWT} end": "[REDACTED]\nsecret: [REDACTED] end",
    }
    assert [
        row["text"]
        for row in collect_sorted(
            redact_secrets(create_documents_df(spark, list(expected_by_text)))
        )
    ] == list(expected_by_text.values())
