"""A public piece vocabulary and the matches of its pieces in words."""

from __future__ import annotations

import ahocorasick
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"  # stands for a space inside pieces


def load_pieces(path: str) -> list[tuple[str, float]]:
    """``(piece, score)`` of every ordinary piece of a sentencepiece model,
    spaces written as spaces. The driver reads the file; tasks get the list."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i).replace(SPACE_MARK, " "), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def matcher(pieces: list[tuple[str, float]]) -> ahocorasick.Automaton:
    """Automaton that yields ``(last position, (length, score, number))`` for
    every occurrence, by last position and the longest piece first."""
    automaton = ahocorasick.Automaton()
    for number, (piece, score) in enumerate(pieces):
        automaton.add_word(piece, (len(piece), score, number))
    automaton.make_automaton()
    return automaton
