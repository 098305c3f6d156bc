"""Test that the per-word encoder produces the same token ids as the reference tokenizer."""

from random import Random

import numpy as np
import pytest

from rollbook.llm import tokens
from tests.llm.support import reference_token_ids, tokenizer_file

TEXT_FRAGMENTS = [
    *(
        "a",
        "The",
        "word",
        "s",
        "'",
        "'s",
        "'ll",
        "1",
        "42",
        ".",
        "!?",
        "é",
        "語",
        "🌱",
        "́",
        "<",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r",
        "\t",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        " ",
        "　",
    ),
    *("à", "í", "Öß", "ɏ", "×", "÷", "\0", "﻿"),
]


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_word_splitting_and_caching_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 500)
    rng = Random(0)
    encoder = tokens.Encoder(tokenizer_file(name).read_text(encoding="utf-8"))
    for _ in range(20):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(400)
        ]
        texts += ["a\n\n\n<|endoftext|> b"]
        encoded = [
            np.frombuffer(ids, tokens.ID).tolist() for ids in encoder.encode(texts)
        ]
        assert encoded == [reference_token_ids(text, name) for text in texts]
    assert encoder.encode(["", ""]) == [b"", b""]
