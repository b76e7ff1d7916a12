"""The recurrent model against plain definitions: probabilities add up, and gradients equal measured slopes."""

import numpy as np

from bizmarts.llm.recurrent import END, STATE, RecurrentModel


def _model(seed=3):
    model = RecurrentModel(4, seed)
    model.start(np.random.default_rng(seed).integers(1, 50, model.rest + 1))
    return model


def _loss(model, window):
    h, total = np.zeros((window.shape[1], STATE), np.float32), 0.0
    for before, word in zip(window[:-1], window[1:]):
        h = model.step(before, h * (before != END)[:, None])[0]
        total -= float(model.log_probabilities(h, word).sum())
    return total


def test_probabilities_add_up_to_one():
    model = _model()
    h = np.random.default_rng(1).standard_normal((5, STATE)).astype(np.float32)
    every = [np.exp(model.log_probabilities(h, np.full(5, w))) for w in range(model.rest + 1)]
    assert np.allclose(sum(every), 1, atol=1e-5)


def test_gradients_equal_measured_slopes():
    model, rng = _model(), np.random.default_rng(2)
    window = rng.integers(0, model.rest + 1, (9, 6))
    window[0], window[4, :3] = END, END
    gradient, _ = model.gradient(window, np.zeros((6, STATE), np.float32))
    for name, values in model.p.items():
        slope = rng.standard_normal(values.shape).astype(np.float32)
        losses = []
        for sign in (1, -1):
            model.p[name] = values + np.float32(sign * 0.01) * slope
            losses.append(_loss(model, window))
        model.p[name] = values
        expected = float((gradient[name] * slope).sum())
        assert abs((losses[0] - losses[1]) / 0.02 - expected) < 0.02 * max(1, abs(expected)), name


def test_whole_text_score_is_the_sum_over_its_words():
    model, rng = _model(), np.random.default_rng(4)
    texts = [np.append(rng.integers(1, model.rest + 1, n), END) for n in (0, 3, 70, 31, 32)]
    found = model.score(texts)
    for text, score in zip(texts, found):
        assert np.isclose(-_loss(model, np.append(END, text)[:, None]), score, rtol=1e-4)
