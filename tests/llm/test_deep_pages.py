"""Pages whose elements are never closed."""

import time

import pytest

from kestrel.llm.main_text import text_blocks


@pytest.mark.parametrize("piece", ["<div>word ", "<div><b>word</i></b></p>", "<i>word</b> "])
def test_time_grows_with_the_length_of_a_page(piece):
    def seconds(n):
        start = time.process_time()
        assert text_blocks(piece * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 25 * max(seconds(4_000), 0.02)
