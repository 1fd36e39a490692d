"""Test secret scanning. All credentials here are fake."""

from __future__ import annotations

import random
import re
import time

import pytest

from rollwright.llm import spans
from rollwright.llm.secret_scan import CERTAIN_KINDS, find_secrets, iter_secret_spans
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support.tables import assert_same_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_scan(text):
    yield from (
        ("assign", *match.span())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    )
    yield from (
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    )
    yield from (
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    )


def test_high_confidence_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"==: \"'\nx",
        "Token",
        "toKen",
        "api_key",
        "passwd",
        "AKIA",
        "0123456789",
        "abcdef12",
        "QRSTUVWX",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        actual = [span[:3] for span in iter_secret_spans(text) if span[3]]
        assert actual == list(reference_secret_scan(text))
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == set(CERTAIN_KINDS)


@pytest.mark.parametrize(
    ("source", "literals"),
    [
        (
            'a = "Tr0ub4"\nb = "dor&3x"\nboth = a + b\nDB_PASS = both',
            ["Tr0ub4", "dor&3x"],
        ),
        ('x = "first-Value9"\nx = "later-Value8"\npwd = x', ["later-Value8"]),
        ("const clientSecretValue: string = `w!nter#2o31`;", ["w!nter#2o31"]),
        ("$config['db_pwd'] = 'm@de.up' . '4you!';", ["m@de.up", "4you!"]),
        ('signingKey := "n0t/a+real!key"', ["n0t/a+real!key"]),
        ('{"user": "administrator", "private-key": "zq!81 kd#02"}', ["zq!81 kd#02"]),
        ("PART=k3y!mat3rial\nexport AUTH=${PART}", ["k3y!mat3rial"]),
        ("db:\n  passphrase: c0rrect!horse # rotate", ["c0rrect!horse"]),
        ('#define WIFI_PASS "n0t-my-wifi"', ["n0t-my-wifi"]),
        ("<password>f@ke-Pa55</password>", ["f@ke-Pa55"]),
        ('url = "postgres://app:s0me!thing@db.example/app"', ["s0me!thing"]),
        ('conn = "Server=db;Pwd=fak3!Word7;"', ["fak3!Word7"]),
        ('pw = os.getenv("PW", "d3fault!Pw")', ["d3fault!Pw"]),
        (
            'PEM = """first!Line1\nsecond!Line2"""\nprivate_key = PEM',
            ["first!Line1\nsecond!Line2"],
        ),
        (
            "tls:\n  private_key: |\n    first!Line1\n    second!Line2\n  port: 443",
            ["first!Line1\n    second!Line2"],
        ),
        (
            "app.yaml: |\n  port: 443\n  private_key: >-\n    n3sted!made-up\n",
            ["n3sted!made-up"],
        ),
        ("script: |\n  export PWD_HINT=none\n  pwd=in!a-Bl0ck\n", ["in!a-Bl0ck"]),
        (
            '- name: DB_PASS\n  value: "p0d!made-up"\n- name: HOST\n  value: "db-17.example"',
            ["p0d!made-up"],
        ),
        ('<add key="SmtpPassword" value="m@il-Pa55x"/>', ["m@il-Pa55x"]),
        ('{"name": "auth", "value": "j5on!made-up"}', ["j5on!made-up"]),
        ("define('DB_PASSWORD', 'bl0g!made-up');", ["bl0g!made-up"]),
        (
            'a = "s3t!made-up"; db.setUser("admin-user7"); db.setPassword(a)',
            ["s3t!made-up"],
        ),
        ('props.setProperty("db.password", "pr0p!made-up")', ["pr0p!made-up"]),
        (
            "client --user admin-user7 --password cl1!made-up --token --verbose",
            ["cl1!made-up"],
        ),
        ("Use --password to log in, or call setPassword(newValue).", []),
        (
            'password_file = "/etc/app/pw.txt"\nbypass = "xK9!mQ2#vL"\npublic_key = "xK9!mQ2#vLr7"',
            [],
        ),
        (
            'pwd = "<your value>"\npw = "changeme"\npass = read()\nauth = other_name\nif pwd == "xK9!mQ2#": x',
            [],
        ),
        ("The key: practice. Her pass: wonderful!", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(source, literals):
    assert [
        source[start:end]
        for kind, start, end, *_ in sorted(iter_secret_spans(source))
        if kind == "literal"
    ] == literals


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a=",
        'a="',
        "a-",
        "a:",
        "<a>",
        "://a:",
        "pwd=pwd+pwd\n",
        'a="b" ',
        "a= ",
        "\\",
    ]
    + ['a="""\n', " a: |\n", "--a", " --a", "setA(", "set", "name: a "],
)
def test_scan_avoids_quadratic_time_on_repetitive_input(unit):
    start_time = time.process_time()
    list(iter_secret_spans(f'x="{unit * 40_000}'))
    assert time.process_time() - start_time < 5


def test_redaction_and_span_summary_handle_edge_case_rows(spark):
    secret_text = f"é token={'ab12' * 6} pwd='m@de-up!77'"
    rows = make_edge_case_rows(secret_text)
    secrets_df = find_secrets(create_documents_df(spark, rows))
    expected = [
        (
            doc_id,
            doc_text and doc_text.replace(secret_text, "é [assign] pwd='[literal]'"),
        )
        for doc_id, doc_text in rows
    ]
    assert_same_rows(spans.redact_spans(secrets_df), expected)
    summary_df = spans.summarise_spans(
        secrets_df.where("doc_id = -4"), CERTAIN_KINDS, by_kind=False
    ).drop("base_sha256")
    assert_same_rows(
        summary_df, [(-4, 1, 0, 1, "assign:2:32,hex:8:32,literal:38:48")] * 2
    )
