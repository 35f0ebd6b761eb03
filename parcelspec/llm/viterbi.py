"""Viterbi decoding of long sequences with a fixed penalty for switching labels."""

from __future__ import annotations

import numpy as np

STEPS_PER_CHUNK = 128


def decode_spans(
    scores: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on integer `scores[label, step]` and return each span's start step and label.

    Switching labels at step t costs `penalties[t]`. A zero penalty always starts a new span,
    so one call can decode many concatenated sequences. Ties go to the lower label.
    """
    n_steps = scores.shape[1]
    if not n_steps:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    relative_scores = _forward_pass(scores, penalties)
    is_switch = np.ones(scores.shape, bool)
    is_switch[:, 1:] = relative_scores[:, :-1] <= -penalties[1:]
    switch_steps = [np.flatnonzero(row) for row in is_switch]
    spans, end = [], n_steps - 1
    while end >= 0:
        label = relative_scores[:, end].argmax()
        start = switch_steps[label][switch_steps[label].searchsorted(end, "right") - 1]
        spans.append((start, label))
        end = start - 1
    starts, labels = np.array(spans[::-1]).T
    return starts, labels


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and step, relative to the best score at that step.

    The sequence is split into chunks that are processed in lockstep, each starting from an estimate of the
    previous chunk's final state. Chunks with a wrong estimate are recomputed. The penalty bounds the score
    gap between labels, so the effect of a wrong estimate fades quickly and two passes usually give the exact result.
    """
    n_labels, n_steps = scores.shape
    padding = -n_steps % STEPS_PER_CHUNK
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_labels, -1, STEPS_PER_CHUNK)
        .transpose(2, 0, 1)
    )
    switch_scores = (
        -np.pad(penalties, (0, padding))
        .astype(scores.dtype)
        .reshape(-1, STEPS_PER_CHUNK)
        .T
    )
    relative_scores = np.zeros(emissions.shape, scores.dtype)
    initial_states = np.zeros(emissions.shape[1:], scores.dtype)
    pending_chunks = np.arange(emissions.shape[2])
    while len(pending_chunks):
        state = initial_states[:, pending_chunks]
        chunk_scores = emissions.take(pending_chunks, 2)
        for step_scores, switch_score in zip(
            chunk_scores, switch_scores.take(pending_chunks, 1)
        ):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(0)
            state = step_scores
        relative_scores[:, :, pending_chunks] = chunk_scores
        pending_chunks = 1 + np.flatnonzero(
            (initial_states[:, 1:] != relative_scores[-1, :, :-1]).any(0)
        )
        initial_states[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_steps]
