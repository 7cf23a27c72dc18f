"""Token ids of words that hold any letter, beside signs and joined to others."""

from __future__ import annotations

import random
import sys

import pyarrow as pa

from tidewell.llm import tokens


def equal_ids(texts: list[str]) -> None:
    encoder = tokens.Encoder(tokens.tokenizer_path())
    ids, sizes = encoder.encode(pa.array(texts))
    want = encoder._plain(texts)
    at = 0
    for text, n, expected in zip(texts, sizes.tolist(), want):
        assert ids[at:at + n].tolist() == expected, ascii(text)
        at += n


def test_every_character_before_and_after_signs():
    every = [chr(c) for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    every = [c for c in every if ord(c) < 0x3400 or 0xA000 <= ord(c) < 0xAC00 or 0xF900 <= ord(c) < 0x12000]
    equal_ids([f"a{c}, {c}.b ({c}{c})" for c in every])


def test_random_texts():
    dice = random.Random(5)
    ranges = [(32, 127), (32, 127), (9, 14), (0xA0, 0x250), (0x300, 0x370), (0x370, 0x530), (0x900, 0xA80), (0x1E00, 0x2070)]
    equal_ids(["".join(chr(dice.randrange(*dice.choice(ranges))) for _ in range(dice.randrange(60))) for _ in range(5000)]
              + ["BELEDİYESİ, ANKARA"])


def test_many_new_words_are_encoded_in_small_groups(monkeypatch):
    words = [f"{a}{b}{c}{sign}" for a in "abcdefgh" for b in "qrstuvwxyz" for c in range(300) for sign in ("é", "x7")]
    letters = [a + b + c for a in "theandof" for b in "inonat" for c in "qrstuvwxyz"]
    encoder = tokens.Encoder(tokens.tokenizer_path())
    want = sum(encoder._plain(words + letters), [])
    whole, lines = encoder._plain, []
    monkeypatch.setattr(encoder, "_plain", lambda texts: lines.append(texts) or whole(texts))
    ids, _ = encoder.encode(pa.array([" ".join(words + letters)]))
    assert ids.tolist() == want
    assert max(sum(map(len, some)) for some in lines) < 300_000
    assert not {word for some in lines for text in some for word in text.split()} & set(letters)
