import random

import numpy as np

from rolegraph.functions.edit_distance import edit_distances, symbol_codes
from tests.test_sequences import lev


def test_distances_of_many_sequences_at_once():
    rnd = random.Random(4)
    seqs = [[rnd.randint(0, 3) for _ in range(n)] for n in (0, 1, 5, 50, 63, 64, 65, 128, 150, 0, 7, 64)]
    found = list(edit_distances([np.array(s, np.int64) for s in seqs], [np.array(s, np.int64) for s in reversed(seqs)]))
    assert [list(row) for row in found] == [[lev(a, b) for b in reversed(seqs)] for a in seqs]


def test_tokens_without_a_character_keep_codes_of_their_own():
    a, b = symbol_codes("\x21\x1f\x1f", [1, -5, 2_000_000]), symbol_codes("\x21\x22", [])
    assert len(set(a)) == 3 and a[0] == b[0] and not set(a[1:]) & set(b)
