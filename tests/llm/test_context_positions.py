"""Test that overlapping window positions are used as context without being scored twice."""

from unittest.mock import Mock

import numpy as np

from tenura.llm import attention
from tenura.llm.ragged import Ragged
from tests.llm.test_language_model import END, IDS, ARCHITECTURE, build_vocabulary


def test_scoring_predicts_each_position_once(monkeypatch):
    ids = np.append(
        np.random.default_rng(0).integers(
            1, IDS, ARCHITECTURE.context + 50 * ARCHITECTURE.stride - 1
        ),
        END,
    )
    model = attention.AttentionModel.untrained(
        ARCHITECTURE, build_vocabulary(ids, IDS, ARCHITECTURE)
    )
    exponentiate_spy = Mock(wraps=attention._exponentiate)
    monkeypatch.setattr(attention, "_exponentiate", exponentiate_spy)
    model.log10_probabilities(Ragged(ids, np.array([0, len(ids)])))
    assert sum(
        len(scores)
        for (scores,), _ in exponentiate_spy.call_args_list
        if scores.ndim == 2
    ) == len(ids)
