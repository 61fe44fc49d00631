"""Token files are encoded once, and pieces are encoded as the tokenizer does."""

import random

import pyarrow as pa

from labelbench.llm import token_files, tokens
from labelbench.llm.queries import tokenizer_definition
from labelbench.llm.tokens import PieceTokenizer


def test_blocks_of_ids_are_encoded_once(spark, monkeypatch, scratch):
    encode = token_files._encode

    def noted(lengths):
        run = encode(lengths)

        def both(batches):
            for batch in run(batches):
                with open(scratch + "/encoded", "a") as file:
                    file.write("x" * batch.num_rows)
                yield batch
        return both

    monkeypatch.setattr(token_files, "_encode", noted)
    docs = spark.createDataFrame([(i, f"text {i} of many") for i in range(500)], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_definition(), scratch + "/t")
    with open(scratch + "/encoded") as file:
        assert len(file.read()) == spark.read.parquet(scratch + "/t/blocks").count()


def test_pieces_stay_known_when_they_are_no_longer_recent(monkeypatch):
    monkeypatch.setattr(tokens, "RECENT", 20)
    tokenizer, draw = PieceTokenizer(tokenizer_definition()), random.Random(2)
    for _ in range(30):
        text = " ".join(draw.choice(["the", "made", "up"]) + str(draw.randrange(60)) for _ in range(40))
        ids, _ = tokenizer.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
