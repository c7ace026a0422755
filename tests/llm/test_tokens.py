"""Splitting and remembering of text chunks before the BPE model."""

from reelhouse.llm.tokens import PieceEncoder


def test_a_word_meets_the_model_once_whatever_follows_it():
    asked = []
    encoder = PieceEncoder(lambda piece: asked.append(piece) or f"[{piece}]".encode())
    texts = ["so word, word word.\nword  word", "so word\nword, über über!", ""]
    assert encoder.encode(texts[1:]) == [b"[so][ word][\n][word][,][ \xc3\xbcber][ \xc3\xbcber][!]", b""]
    # Two spaces in a row: the text is split as a whole.
    assert encoder.encode(texts[:1]) == [b"[so][ word][,][ word][ word][.][\n][word][ ][ word]"]
    encoder = PieceEncoder(lambda piece: asked.append(piece) or b"")
    asked.clear()
    encoder.encode(["a word word, word."])
    assert sorted(asked) == [" word", ",", ".", "a"]
    assert len(encoder.pieces) + len(encoder.chunks) == 6
