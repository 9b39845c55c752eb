import itertools
import time

import numpy as np
import pytest

from luxlake.llm import page_text
from luxlake.llm.crf import ChainCRF

STORY = "Made up sentences for this test stand here, long enough to be read as a story, with commas and a full stop."


def _texts(html):
    return [b[0] for b in page_text.read_blocks(html)]


@pytest.fixture(scope="module")
def model():
    return page_text.PageModel()


@pytest.mark.parametrize("start", ["<html><head><title>x</title><article>", "<html><head><title>x<body><article>", "<title>x</title><meta charset=u><article>",
                                   "<head><title>x</head><article>"])
def test_omitted_head_and_body_tags(model, start):
    assert model.main_text(f"{start}<p>{STORY}</article>") == STORY


@pytest.mark.parametrize("tag", ["svg", "object", "noscript", "iframe", "template", "textarea"])
def test_hidden_elements_end(tag):
    assert _texts(f"<body><{tag}>hidden<article><p>a</p></article>") == ["a"]  # never closed
    assert _texts(f"<div><{tag}>hidden</div><p>a</p><{tag}>hidden</{tag}>b") == ["a", "b"]  # ends with the element around it
    assert _texts(f"<{tag}>hidden <b>too</b></{tag}><p>a</p>") == ["a"]


def test_blocks_inside_hidden_elements_stay_hidden():
    assert _texts("<div><noscript><div>no</div><p>no</noscript>a</div>") == ["a"]
    assert _texts("<svg><foreignObject><div>no</div></foreignObject><text>no</text></svg>a") == ["a"]
    assert _texts("<svg><svg></svg><text>no</text></svg>a") == ["a"]


def test_deeply_nested_pages_take_linear_time():
    began = time.monotonic()
    assert len(_texts("<div>a" * 50_000)) == 50_000
    assert len(_texts("<div>" * 50_000 + "</span>a</p>" * 50_000)) == 50_000
    assert time.monotonic() - began < 30


def test_odd_tables(spark, model):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    row = (1, None, f"<main><p>{STORY}</main>", "other", None)
    pages = spark.createDataFrame([row, row, (None, "u", None, None, None)], schema)
    found = page_text.extract_text(pages, model)
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found.collect()) == [(0, "", 0), (1, STORY, len(STORY)), (1, STORY, len(STORY))]
    assert page_text.extract_text(pages.where("false"), model).count() == 0


def test_most_probable_labels_equal_those_of_all_labellings():
    rng = np.random.default_rng(3)
    field = ChainCRF([rng.normal(size=(6, 4)) for _ in range(20)], [rng.integers(0, 3, 6) for _ in range(20)], 3, steps=50)
    for length in (1, 2, 5):
        x = rng.normal(size=(length, 4))
        own = x @ field.items

        def weight(labels):
            return field.start[labels[0]] + sum(own[i, l] for i, l in enumerate(labels)) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(field.decode(x)) == max(itertools.product(range(3), repeat=length), key=weight)
