"""The rules for credentials. All credentials are made up for the test: repeated letters and digits in the right form."""

import random
import re
from hashlib import sha256

import pytest

from furlong.llm import queries, secrets

A, H = "aB3" * 40, "0a1b2c3d" * 12
EXAMPLES = {
    "assign": f"password = {A[:14]}", "access": "AKIA" + "Z9" * 8, "hex": H[:20], "temporary_access": "ASIA" + "Z9" * 8,
    "github": "ghp_" + A[:36], "github_fine": "github_pat_" + A[:82], "gitlab": "glpat-" + A[:20], "slack": "xoxb-" + A[:12],
    "slack_hook": f"https://hooks.slack.com/services/T{A[:8]}/B{A[:8]}/{A[:24]}", "google_api": "AIza" + A[:35],
    "google_client": "GOCSPX-" + A[:28], "stripe": "sk_live_" + A[:24], "square": "sq0atp-" + A[:22], "shopify": "shpat_" + H[:32],
    "sendgrid": f"SG.{A[:22]}.{A[:43]}", "mailgun": "key-" + H[:32], "mailchimp": H[:32] + "-us12", "npm": "npm_" + A[:36],
    "pypi": "pypi-AgE" + A[:60], "docker": "dckr_pat_" + A[:27], "digitalocean": "dop_v1_" + H[:64], "databricks": "dapi" + H[:32],
    "azure_storage": f"accountkey={A[:86]}==", "telegram": "123456789:AA" + A[:33], "huggingface": "hf_" + "aB" * 17,
    "json_web_token": f"eyJ{A[:12]}.eyJ{A[:12]}.{A[:12]}", "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{A[:60]}",
    "url_password": "postgres://user:hunter2@host/db"}


def everywhere(rule, text):
    return [(rule.kind, *m.span(), *m.span(rule.group)) for m in re.finditer(rule.pattern, text)
            if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def scan(rules, texts):
    wanted = [secrets.trigram_query(r.pattern) for r in rules]
    index = secrets.TrigramIndex(set().union(*map(secrets._trigrams, wanted)))
    return secrets.scan_texts([t.encode() for t in texts], rules, wanted, index)


def test_each_rule_has_an_example_that_it_finds():
    assert [r.kind for r in secrets.RULES] == list(EXAMPLES)
    for rule in secrets.RULES:
        assert everywhere(rule, f"see {EXAMPLES[rule.kind]} here"), rule.kind
        assert not everywhere(rule, "An ordinary sentence about keys, tokens and https://example.com/a:b pages."), rule.kind


def test_only_rules_without_fixed_text_search_everything():
    assert [r.kind for r in secrets.RULES if secrets.trigram_query(r.pattern) is True] == ["hex"]


def test_filtered_and_full_scans_agree_for_every_rule():
    rng = random.Random(6)
    parts = [*EXAMPLES.values(), *(e[:len(e) // 2] for e in EXAMPLES.values()), *(e.swapcase() for e in EXAMPLES.values())]
    texts = ["".join(rng.choice([" ", "é", "\n", ""]) + rng.choice(parts) for _ in range(rng.randint(0, 5))) for _ in range(800)]
    for rule in secrets.RULES:
        assert scan((rule,), texts) == [everywhere(rule, t) for t in texts], rule.kind
    assert scan(secrets.RULES, texts) == [sorted((s for r in secrets.RULES for s in everywhere(r, t)), key=lambda s: s[1]) for t in texts]


@pytest.mark.parametrize("pattern", ["(?i)secret[0-9]+", "(?i)Éclair123", "(?i)Kelvin", "(?i:mıss)x", "(?i)[s]tone", "(?ai)secret", "a(?i:KIss)b", "É1234"])
def test_letters_with_several_cases_are_found(pattern):
    texts = ["ſecret123", "SECRET1", "éclair123", "ÉCLAIR123", "\u212aelvin", "kelvin", "MISSx", "mıssx", "ſtone", "akißb", "akissb", "akıſſb", "É1234", "é1234"]
    rule = secrets.Rule("own", pattern)
    assert scan((rule,), texts) == [everywhere(rule, t) for t in texts]


def test_query_keeps_the_basic_kinds_apart(spark, tmp_path):
    texts = {1: f"{EXAMPLES['hex']} and {EXAMPLES['github']}", 2: None, 3: EXAMPLES["assign"] + " é " + EXAMPLES["access"]}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    spans = {1: "hex:0:20,github:25:65", 2: "", 3: "assign:0:25,access:28:48"}
    assert {i: r.spans for i, r in rows.items()} == spans
    assert {i: (r.n_assign, r.n_access, r.n_hex) for i, r in rows.items()} == {1: (0, 0, 1), 2: (0, 0, 0), 3: (1, 1, 0)}
    basic = {1: "hex:0:20", 2: "", 3: spans[3]}
    assert {i: r.base_sha256 for i, r in rows.items()} == {i: sha256(b.encode()).hexdigest() for i, b in basic.items()}
