"""What a Python worker keeps between tasks makes room for tasks of another kind."""

import weakref

from tokenizers import Tokenizer, models

from strata.llm.tokens import worker_tokenizer
from strata.llm.words import forget_kept


def test_kept_tokenizers_are_freed():
    kept = weakref.ref(worker_tokenizer(Tokenizer(models.BPE()).to_str()))
    assert kept() is not None
    forget_kept()
    assert kept() is None
