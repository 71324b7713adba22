"""Tagging of personal data: exact decoding of long sequences, span overlaps, long texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from courtline.llm.crf import LinearChain


def plain_viterbi(chain, features):
    scores = chain.weights[features].sum(axis=1).astype(float)
    best, back = scores[0], []
    for row in scores[1:]:
        onward = best[:, None] + chain.moves
        back.append(onward.argmax(axis=0))
        best = onward.max(axis=0) + row
    path = [int(best.argmax())]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1], best.max()


def path_score(chain, features, path):
    return chain.weights[features].sum(axis=1)[np.arange(len(path)), path].sum() + sum(
        chain.moves[a, b] for a, b in zip(path, path[1:]))


def test_cut_sequences_decode_like_whole_ones():
    rng = np.random.default_rng(3)
    chain = LinearChain(rng.normal(0, 1, (30, 4)).astype(np.float32), rng.normal(0, 2, (4, 4)).astype(np.float32))
    lengths = np.array([1, 7, 8, 9, 100, 3, 23, 64, 1])
    features = rng.integers(0, 30, (lengths.sum(), 3))
    for piece in (1, 2, 8, 200):
        found, at = chain.decode(features, lengths, piece), 0
        for length in lengths:
            path, score = plain_viterbi(chain, features[at:at + length])
            assert path_score(chain, features[at:at + length], found[at:at + length]) == pytest.approx(score, abs=1e-3)
            assert list(found[at:at + length]) == path
            at += length
