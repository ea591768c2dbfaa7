import pyarrow as pa
import pytest

from rollbook.llm.words import Words


@pytest.mark.parametrize("kind", [pa.binary(), pa.string(), pa.large_binary()], ids=str)
@pytest.mark.parametrize("start", [0, 1, 8, 11, 20])
def test_sliced_array_yields_only_words_in_slice(kind, start):
    texts = ["One two", "", " THREE\tfour\nÄ ", "five"] * 5
    words = Words.of(pa.array(texts, kind)[start : start + 6])
    expected = [
        (i, word)
        for i, text in enumerate(texts[start : start + 6])
        for word in text.encode().lower().split()
    ]
    assert (
        list(zip(words.owners(), words.vocabulary.take(words.numbers).to_pylist()))
        == expected
    )
