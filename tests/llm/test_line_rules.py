"""Shared lines sent to every task or joined to their texts: the same result."""

from martwise.llm.line_rules import judged


def test_both_ways_to_reach_shared_lines_agree(spark):
    body = "One more invented sentence number {} with enough words of its own to stay a document after all."
    texts = [(i, f"Home | About\n{body.format(chr(97 + i) * 4)}" if i % 2 else body.format(chr(97 + i) * 4), "a") for i in range(20)]
    texts += [(20, None, "a"), (21, "", "a"), (22, "Home | About", "a"), (23, "Home | About\n" + body.format("zz"), None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in judged(documents).collect()}
    assert found == {r["doc_id"]: r for r in judged(documents, sent_lines=0).collect()}
    assert found[1]["n_shared_words"] == 3 and "Home" not in found[1]["text"]
    assert found[22]["text"] == "" and not found[22]["kept"] and found[23]["n_shared_words"] == 0
    assert found[20]["text"] is None and found[1]["kept"] and found[2]["kept"]
