import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, pass string, dropped_lines string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, or from (text, source) pairs, with columns that operators also use."""
    def build(texts, ids=None):
        pairs = [t if isinstance(t, tuple) else (t, "s") for t in texts]
        rows = [(i, t, "en", s, None if t is None else len(t), "x", None)
                for i, (t, s) in zip(ids or range(len(pairs)), pairs)]
        return spark.createDataFrame(rows, DOCS)
    return build


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    """NULL, empty, blank, repeated, very long and single-word texts; a repeated row."""
    texts = [None, "", " \n\t ", "one", "same text here", "same text here", "x" * 50_000,
             "word " * 20_000, ("é 😀 ü", None), ("last line\n\n", None)]
    return docs_of([*texts, ("again", "t"), ("again", "t")], [*range(len(texts)), 77, 77])


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
