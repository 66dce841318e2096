"""Token ids of texts against the tokenizer library. All texts are made up."""

import os
import random

from tokenizers import Tokenizer

from pillbox.llm import words


def test_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), words.WordEncoder(path)
    assert encoder.plain and encoder.lowers
    rng = random.Random(5)
    parts = ["the", "Word", "STRASSE", "straße", "été", "été", "ΣΑΣ", "σας", "İstanbul", "ǅ", "漢字", "it's", "we'll", "don't.", "'s", "a1b2", "3.14", ".", "...", "?!", "x,", "y.z", " ", " ", "\x00",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>a", "🙂", "👩‍👩‍👧", "नमस्ते", "ﬁ", "Å", "K", "ß.", "\x1c", "ª", "ⅷ", "ʰ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "\n", "\t "]) for _ in range(rng.randint(0, 12))) for _ in range(20_000)]
    for at in range(0, len(texts), 50):
        some = texts[at : at + 50]
        got = [ids.tolist() for ids in encoder.encode([t.encode() for t in some])]
        assert got == [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
