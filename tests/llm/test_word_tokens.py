"""Remembered words have the ids that the tokenizer gives them."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewater.llm.word_tokens import WordMemory, WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_with_marks_reuse_the_bare_word():
    memory, asked = WordMemory(Tokenizer.from_file(PATH)), []
    encode = memory._encode
    memory._encode = lambda texts: asked.extend(texts) or encode(texts)
    memory.ids(["harbour", "lighthouse"])
    memory.ids(["harbour.", "harbour,", "lighthouse!?", "lighthouse..."])
    assert sum("harbour" in text for text in asked) == sum("lighthouse" in text for text in asked) == 1


def test_ids_are_those_of_the_whole_text():
    # Words made up for the test: letters that become a letter and an accent, special tokens, marks in odd places.
    words = ["Plain", "plain.", "\u0130", "\u0130.", "xy\u0130!", "\u0958.", "\u0958", "\ufb1d,", "stra\u00dfe;", "\u65e5\u672c\u8a9e.",
             "\ufb01.", "\u03a3\u03a3.", "e\u0301.", "don't.", "a|b.", "|", "|.", "...", "<|endoftext|>", "<|endoftext|>.", "x<|endoftext|>.",
             "e.g.", "3.", "a3.", "\u00b2.", "a\u00a0b.", "\u00a0", "x\u2028.", "a\x1c.", "\U0002a6d6.", "\u1c89.", "\ua7cb\ua7cb.", "=\u0338", "a.\u0338"]
    tokenizer = Tokenizer.from_file(PATH)
    texts = [*words, " ".join(words), "", None, " \n", " ".join(reversed(words))]
    for coder in (WordTokenizer(tokenizer.to_str()), WordTokenizer(tokenizer.to_str(), remembered=1)):
        for part in (texts, texts[::-1]):
            ids, counts = coder.encode(pa.array(part))
            want = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in part]
            assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
