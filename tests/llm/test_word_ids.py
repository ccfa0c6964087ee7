"""Both encoders give the ids of the tokenizers library, for remembered and for new words."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, packing

LETTERS = "ab'sTdlEé́ß \n\t<|>1½Σς漢😀_-. \x85"


@pytest.mark.parametrize(("encoder", "file"), [(packing.LowerWordEncoder, "word_bpe_49k.json"),
                                               (bpe.ByteLevelEncoder, "byte_bpe_50k.json")])
def test_ids_equal_the_library(encoder, file, monkeypatch):
    # Few words are remembered, so that most texts mix known and forgotten ones.
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    draw = random.Random(5)
    texts = [None, "", " \n", "It's <|endoftext|>x <|end I'LL ''s --'s 12a3", "ab" * 900, *(
        "".join(draw.choices(LETTERS, k=60)) for _ in range(500))]
    library, own = Tokenizer.from_file(path), encoder(path)
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert [ids for at in range(0, len(texts), 50) for ids in own.encode(texts[at:at + 50])] == expected
    assert own.encode([]) == []
