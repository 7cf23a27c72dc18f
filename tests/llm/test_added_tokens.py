"""Token ids of texts that hold the strings of the tokenizer's added tokens."""

from __future__ import annotations

import pyarrow as pa

from tidewell.llm import tokens


def test_texts_with_added_tokens_are_encoded_whole():
    # Invented texts with markers in the middle, at the ends, in capitals and side by side.
    texts = ["plain, text", "one<|endoftext|>two", "<|startoftext|>a b<|endoftext|>", None, "", "x <|ENDOFTEXT|>", "last one's"]
    encoder = tokens.Encoder(tokens.tokenizer_path())
    ids, sizes = encoder.encode(pa.array(texts))
    want = encoder._plain([t or "" for t in texts])
    assert sizes.tolist() == [len(i) for i in want] and ids.tolist() == sum(want, [])
    assert want[1] == [637, 49407, 1237]
