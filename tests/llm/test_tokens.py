import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlake.llm import tokens
from playlake.llm.arrays import slice_by_size
from playlake.llm.tokens import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*"   \n\t\r 　\x1c\x85,.;'、。▁é́語の😀", "it", "'s", "'ll", "12", "The"]


def get_tokenizer_path(tokenizer):
    return Path(os.environ["TOKENIZER_DIR"], tokenizer)


def reference_token_counts(tokenizer, texts):
    path = str(get_tokenizer_path(tokenizer))
    if tokenizer.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    encode = Tokenizer.from_file(path).encode
    return [len(encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
@pytest.mark.parametrize("remember", [0, tokens.CACHE_BYTES])
def test_token_counts_match_full_text_tokenization(
    spark, configure, tokenizer, remember
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=80)) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "x" * 20_000,
        "語の語。" * 5000,
    ]
    docs_df = documents(spark, texts).withColumn("n_tokens", F.lit("old"))
    counts_df = count_tokens(docs_df, tokenizer, remember=remember)

    filled_texts = [text or "" for text in texts]
    byte_sizes = [len(text.encode()) for text in filled_texts]
    expected = list(
        zip(
            range(len(texts)),
            byte_sizes,
            reference_token_counts(tokenizer, filled_texts),
        )
    )
    assert (
        sorted(counts_df.select("doc_id", "n_bytes", "n_tokens").collect()) == expected
    )


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
def test_long_texts_are_split_into_chunks(tokenizer):
    path = get_tokenizer_path(tokenizer)
    split_pattern = tokens._find_safe_split_pattern(
        tokens._LOADERS[path.suffix](path.read_bytes())
    )
    assert max(map(len, split_pattern.split(generate_text(0, 5000)))) < 10


def test_batches_are_balanced_by_size():
    sizes = [4, 4, 0, 4, 30, 1, 9]
    assert [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)] == [
        [4, 4, 0],
        [4],
        [30],
        [1, 9],
    ]


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="is none of"):
        count_tokens(documents(spark, []), "vocabulary.txt")
