"""Secret scans against a plain restatement of the rules. All credentials are made up."""

import random
import re

from martwise.llm import secret_scan
from martwise.session import scratch_dir

RULES = [("assign", r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|(?i:secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
         ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16)]
PARTS = ["password", "PassWd", "secret", "api_key", "ApiKey", "token", "=", ": ", "'", '"', " ", "\n", "é", "日本", "\U0001f511", "AKIA",
         "ABCDEFGHIJKLMN", "0123456789abcdef", "00ff", "Zx81kfQ09_pL", "mN", "x" * 11, "AKIAAKIA1234567890", "=="]


def expected(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, least) in enumerate(RULES)
             for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_findings_match_brute_force(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(600)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(f["kind"], f["start"], f["end"]) for f in r["findings"]]
             for r in secret_scan.secrets_by_document(documents, scratch_dir(spark, "ledger")).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}
    assert {kind for f in found.values() for kind, *_ in f} == {"assign", "access", "hex"}


def test_blobs_added_twice_and_clashing_names(spark):
    ledger = scratch_dir(spark, "ledger")
    schema = "doc_id long, text string, Blob string, findings int, blob_ string"
    documents = spark.createDataFrame([(1, "token=abcdefghijkl1", "b", 1, "c"), (2, "none", None, None, None)], schema)
    secret_scan.scan(documents, ledger).write.mode("append").parquet(f"{ledger}/rules={secret_scan.RULE_VERSION}")
    assert secret_scan.secrets_by_document(documents, ledger).count() == 2
    masked = secret_scan.redact_secrets(documents, ledger)
    assert sorted(map(tuple, masked.collect())) == [(1, "[REDACTED]", "b", 1, "c"), (2, "none", None, None, None)]
