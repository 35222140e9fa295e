"""Test secret scanning. All credentials in this file are fake and grant no access."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm import queries
from starlens.llm.secret_scan import find_secrets, scan_text
from starlens.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted
from tests.support import create_df

PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "0123abcd",
    "MADEUP7",
    *"é=: \"'\n+${}<>/(\\",
]

SECRET_CASES = {
    "short value": ('db_password = "fake!42"', ["fake!42"]),
    "annotation": ("api_key: str = 'made-up-9'", ["made-up-9"]),
    "json": ('{"user": "anna-b1", "clientSecret": "fake 42x"}', ["fake 42x"]),
    "yaml": ("db:\n  host: db-01.test\n  pwd: fake4242", ["fake4242"]),
    "subscript": ("env['AUTH_TOKEN'] = r'fake\\'42'", ["fake\\'42"]),
    "walrus and arrow": (
        "pass := `fake42a`; 'secret' => 'fake42b'",
        ["fake42a", "fake42b"],
    ),
    "macro": ('#define WIFI_PASS "fake4242"', ["fake4242"]),
    "xml": ("<user>anna-b1</user><password>fake4242</password>", ["fake4242"]),
    "option": ("run --db-password=fake4242 --verbose", ["fake4242"]),
    "connection string": ('url = "Server=db1;Pwd=fake4242;Port=5432"', ["fake4242"]),
    "block": ('private_key = """fake\n4242"""', ["fake\n4242"]),
    "aliases": (
        'a = "fake4242"\nb = a\nother = "unused99"\nconnect(password=b)',
        ["fake4242"],
    ),
    "concatenation": (
        'x = "fak"; y = "e42"\ntoken = (x +\n y + "z")',
        ["fak", "e42", "z"],
    ),
    "appending": ('x = "fak"\nx += "e4242"\nsecret = x', ["fak", "e4242"]),
    "interpolation": ('t = "fake4242"\nauthorization = f"{t}"', ["fake4242"]),
    "later definition": (
        "password: ${inner}\ninner: $last\nlast=fake4242",
        ["fake4242"],
    ),
    "reassignment": (
        'a = "first111"\na = "second22"\npassword = a\na = "third333"',
        ["second22"],
    ),
}
NON_SECRET_TEXTS = [
    "The secret: patience. A token = nothing more.",
    'password = os.environ["DB_PASSWORD"]',
    "password = settings.db_password",
    'password = "${FROM_VAULT}"',
    'password = "<your password>"; token = "xxxxxxxx"',
    'password_prompt = "Enter-1t"; tokenizer = "bpe-50k"; bypass = "route-66"',
    'if password == "compared1":',
    '"password": "Please choose a longer one"',
    "a = b\nb = a\npassword = a",
]


def find_pattern_spans(text):
    spans = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def literals(text):
    return [
        text[finding.start : finding.end]
        for finding in scan_text(text)
        if finding.kind == "literal"
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_regex_matches_are_always_reported(text):
    spans = [finding[:3] for finding in scan_text(text) if finding.kind != "literal"]
    assert spans == find_pattern_spans(text)


@pytest.mark.parametrize("text, expected", SECRET_CASES.values(), ids=SECRET_CASES)
def test_detects_literals_that_flow_into_sensitive_names(text, expected):
    assert literals(f"😀 {text}") == expected


@pytest.mark.parametrize("text", NON_SECRET_TEXTS)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


def test_scans_long_and_adversarial_inputs_in_linear_time():
    assert literals('a = "fake42"\n' + "a = a + a\n" * 20_000 + "token = a") == [
        "fake42"
    ]
    for text in [
        "a=" * 50_000,
        "a" * 10**6 + "=",
        'a="' * 50_000,
        "<a>" * 50_000,
        "a:" * 50_000,
    ]:
        assert literals(text) == []


def test_handles_edge_case_rows(spark):
    text_with_secret = "é" * 10**6 + " AKIAMADEUPMADEUP00"
    rows = [
        (None, text, 1)
        for text in [*EDGE_CASE_TEXTS, text_with_secret, text_with_secret]
    ]
    docs = create_df(spark, "doc_id long, text string, secrets int", rows)
    actual = sorted(
        [finding[:3] for finding in row.secrets] for row in find_secrets(docs).collect()
    )
    assert (
        actual
        == [[]] * len(EDGE_CASE_TEXTS) + [[("access", 10**6 + 1, 10**6 + 19)]] * 2
    )
    assert find_secrets(docs.limit(0)).collect() == []


def test_secret_spans_query_matches_reference_regexes(spark, sample_folder):
    docs = collect_sorted(read_corpus_table(spark, sample_folder, "documents"))
    result = collect_sorted(queries.secret_spans(spark, sample_folder))
    assert any(row.n_assign for row in result)
    for doc, row in zip(docs, result, strict=True):
        spans = find_pattern_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
