"""Token counts of long texts in which no piece ends, against the tokenizer itself."""

import os
import random

import numpy as np
import pytest

from kvshift.llm.token_counts import TokenCounter

TOKENIZER = os.environ.get("TOKENIZER_DIR", "") + "/byte_bpe_50k.json"


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_unbroken_texts_count_as_the_tokenizer_counts_them():
    from tokenizers import Tokenizer

    exact, some = Tokenizer.from_file(TOKENIZER), random.Random(5)
    # Made-up texts: periodic ones, which never forget how they began, random letters, and other scripts.
    texts = [
        "a" * 5001, "", "".join(some.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "ab" * 3000 + "x", " " * 6000, "=" * 7777,
        "日本語" * 900, "plain words " * 50, "-" * 129 + "a" * 127 + " " * 300 + "b", "the" * 4000 + " " + "ing" * 3000,
    ]
    data = [text.encode() for text in texts]
    at = np.cumsum([0, *map(len, data)])
    with open(TOKENIZER, encoding="utf-8") as f:
        found = TokenCounter(f.read()).count(np.frombuffer(b"".join(data), np.uint8), at)
    assert found.tolist() == [len(exact.encode(text, add_special_tokens=False).ids) for text in texts]
