"""Class names around the article that seem to speak against it."""

import pytest

from kestrel.llm.main_text import main_text

STORY = "A story of some length that fills a paragraph. " * 5


@pytest.mark.parametrize("names", ["content-sidebar-wrap", "site has-sidebar", "layout no-sidebar", "with-banner"])
def test_names_of_a_layout_are_ignored(names):
    assert main_text(f"<div class='{names}'><p>{STORY}</p></div>") == STORY.strip()


@pytest.mark.parametrize("tag", ["main", "article"])
def test_an_article_counts_within_a_misleading_name(tag):
    assert main_text(f"<div class='social'><p>Follow us</p><{tag}><p>{STORY}</p></{tag}></div>") == STORY.strip()


@pytest.mark.parametrize("names", ["related", "comments", "sidebar-wrap"])
def test_articles_beside_the_main_one_stay_out(names):
    other = f"<div class='{names}'><article><p>{'Another text. ' * 30}</p></article></div>"
    assert main_text(f"<article><p>{STORY}</p></article>{other}") == STORY.strip()
    assert main_text(f"<div class='social'><main><p>{STORY}</p>{other}</main></div>") == STORY.strip()
