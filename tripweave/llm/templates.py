"""Text templating: replace numbers, names and units with typed placeholders and hash sliding token windows."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    dictionary_encode_words,
    sizes_to_offsets,
    concat_ranges,
    hash_strings,
)

NUMBER, UNIT, NAME = 1, 2, 3

# Matches a number with its separators, a unit symbol, one Chinese or Japanese character, or a run of other letters.
_TOKEN = re.compile(r"[^\W\d_\u3040-\u9fff]+|\d+(?:[.,]\d+)*|[$€£¥%°\u3040-\u9fff]")

# English number words, units, and stop words that are not names even when capitalised at the start of a sentence.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNIT_SIGNS = "$ € £ ¥ % ° mm cm km ft mi mg kg lb lbs oz ml mph kph usd eur percent foot feet inch inches".split()
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram ounce pound
    ton liter litre gallon cup second minute hour day week month year degree dollar euro cent
""".split()
_COMMON_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given he
    her his how i if in is it its let no not of on she so suppose that the their then there these they this to was
    we were what when where which while who why will with you
""".split()


class Templates(NamedTuple):
    """Tokenised texts: `words` holds the hash of each lowercased token, and `kinds` its slot type (0 if none)."""

    words: Ragged
    kinds: np.ndarray

    def window_hashes(self, width: int, with_slots: bool) -> np.ndarray:
        """Hash each sliding window of `width` tokens, replacing slot values with their types if `with_slots` is set."""
        tokens = (
            np.where(self.kinds > 0, self.kinds, self.words.values)
            if with_slots
            else self.words.values
        )
        hashes = np.zeros(max(0, len(tokens) - width + 1), np.uint64)
        for offset in range(width):
            hashes += tokens[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        return hashes

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat token positions to row indices and offsets within those rows."""
        rows = np.searchsorted(self.words.offsets, positions, "right") - 1
        return rows, positions - self.words.offsets[rows]

    def slot_values(self, starts: np.ndarray, width: int) -> Ragged:
        """Return the hashes of the slot tokens in each window, in order."""
        positions = starts[:, None] + np.arange(width)
        is_slot = self.kinds[positions] > 0
        return Ragged(
            self.words.values[positions[is_slot]], sizes_to_offsets(is_slot.sum(axis=1))
        )


def canonicalise(texts: pa.Array) -> Templates:
    """Tokenise texts and assign slot types. Each distinct word is processed once, and punctuation is dropped."""
    vocabulary, words = dictionary_encode_words(texts)
    tokens_per_word = pa.array(
        map(_TOKEN.findall, vocabulary.to_numpy(zero_copy_only=False)),
        pa.list_(pa.string()),
    )
    encoded = tokens_per_word.flatten().dictionary_encode()
    token_counts = tokens_per_word.value_lengths().to_numpy()[words.values]
    token_ids = encoded.indices.to_numpy()[
        concat_ranges(tokens_per_word.offsets.to_numpy()[words.values], token_counts)
    ]
    lowercased = pc.utf8_lower(encoded.dictionary)
    hashes = Ragged(
        hash_strings(lowercased)[token_ids],
        sizes_to_offsets(token_counts)[words.offsets],
    )
    return Templates(
        hashes, _classify_tokens(encoded.dictionary, lowercased)[token_ids]
    )


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(words))

    masks = {
        NUMBER: pc.or_(
            pc.utf8_is_digit(pc.utf8_slice_codeunits(tokens, 0, 1)),
            is_in(_NUMBER_WORDS),
        ),
        UNIT: is_in(
            [*_UNIT_SIGNS, *_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS)]
        ),
        NAME: pc.and_not(pc.utf8_is_title(tokens), is_in(_COMMON_WORDS)),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()], list(masks)
    ).astype(np.uint8)
