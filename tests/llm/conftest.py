import math
import os
import random

import pytest
from tokenizers import Tokenizer

from journeylens.llm.tokenizing import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default tokenizer, configured to encode special tokens as plain text."""
    default_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    default_tokenizer.encode_special_tokens = True
    return default_tokenizer


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls, empty and very long texts, duplicates, noise, and invalid URLs and vectors."""
    rng = random.Random(5)
    clean_texts = [f"{generate_text(rng, 60)}\nAll rights reserved" for _ in range(40)]
    noisy_texts = [generate_text(rng, 40).replace(" ", "### ") for _ in range(12)]
    texts = [
        *clean_texts,
        *noisy_texts,
        clean_texts[0],
        clean_texts[1].upper(),
        "ba " + clean_texts[2],
        *EDGE_CASE_TEXTS,
    ]
    urls = [
        None,
        "",
        "example.org/es/1",
        "https://",
        "HTTP://WWW.Example.ORG/es/2?x=/en/1#top",
        "http://example.org/en/15",
        "http://example.org",
        "http://example.org?to=/es/",
        "http://notexample.org/es/3",
        "ftp://com/de/",
        "http://example.com:8080/de/4",
        "http://a.example.com/fr/x://b.example.org/es/",
        "http://É.example.com/DE/\n5",
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0],
        [3.0, 0.1],
        [1.0, 0.0, 0.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (
                doc_id,
                text,
                rng.choice(["en", None]),
                rng.choice(["a", "B", "é", None]),
                None,
            )
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            *[(doc_id, int(doc_id < 40), 0) for doc_id in range(52)],
            (55, None, None),
            (999, 1, 1),
        ],
        pages=[
            (page_id, url, rng.choice([None, "", "<p>text</p>"]))
            for page_id, url in enumerate(urls)
        ],
        embeddings=[
            (vector_id, vector, None) for vector_id, vector in enumerate(vectors * 2)
        ],
    )
