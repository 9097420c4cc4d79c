"""Ids of the prefix table against the library's own encoder."""

import random
from hashlib import sha256

from sentencepiece import SentencePieceProcessor

from martwise.llm.pieces import tokenizer_file
from martwise.llm.sentence_pieces import PrefixEncoder, piece_encoded_documents

PARTS = [*"aaabcdeéßth  \t\n\x00▁中文🙂０１12,.<>/s", "the", "tion", "<s>", "<0x0A>", "́", "  ", "ing", " a", "œuvre"]


def test_random_texts_have_the_library_ids():
    path = tokenizer_file("piece_bpe_32k.model")
    known, library, deal = PrefixEncoder(path, remembered=500), SentencePieceProcessor(model_file=path), random.Random(5)
    texts = ["".join(deal.choices(PARTS, k=deal.randrange(30))) for _ in range(5000)]
    texts += ["", " ", "\n", "a" * 20_001, "zu " * 9000, "퟿", "▁", "▁▁a"]
    for start in range(0, len(texts), 700):
        part = texts[start:start + 700]
        assert [memoryview(x).cast("i").tolist() for x in known.ids(part)] == library.encode(part)


def test_documents_round_trip(spark, tmp_path):
    texts = [None, "", "Plain words, twice.", "Plain words, twice.", " two  spaces ", "naïve 中文 🙂\n\tx", "long " * 50_000]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))

    def digest(text):
        return sha256(text.encode()).hexdigest()

    ids = [library.encode(t or "") for t in texts]
    want = [(r[0], len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for r, x in zip(rows, ids)]
    assert sorted(map(tuple, piece_encoded_documents(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert piece_encoded_documents(spark, f"{tmp_path}/none").collect() == []
