import numpy as np
import pytest

from eventrisk.operators import evaluation


def _brute_auc(p, y):
    pos = [pi for pi, yi in zip(p, y) if yi == 1]
    neg = [pi for pi, yi in zip(p, y) if yi == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_log_loss_and_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    eta = np.round(rng.normal(size=700), 1)          # rounding creates many ties
    y = (rng.random(700) < 1 / (1 + np.exp(-eta))).astype(int)
    p = 1 / (1 + np.exp(-eta))
    rows = [(int(g), int(yi), float(e), float(pi)) for g, yi, e, pi in zip(rng.integers(0, 3, 700), y, eta, p)]
    rows.append((0, 1, None, None))
    df = spark.createDataFrame(rows, "g int, y int, eta double, p double")
    one = evaluation.binary_metrics(df, "y", "eta", "p").first()
    assert one.scored == 700
    assert one.auc == pytest.approx(_brute_auc(p, y), abs=1e-12)
    ll = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert one.log_loss == pytest.approx(ll, abs=1e-12)
    assert one.tp == int(((p >= 0.5) & (y == 1)).sum()) and one.fn == int(((p < 0.5) & (y == 1)).sum())
    per_group = {r.g: r.auc for r in evaluation.binary_metrics(df, "y", "eta", "p", groups=["g"]).collect()}
    for g in range(3):
        sel = [i for i in range(700) if rows[i][0] == g]
        assert per_group[g] == pytest.approx(_brute_auc(p[sel], y[sel]), abs=1e-12)
    approx = evaluation.approx_auc(df, "y", "p").first()
    assert abs(approx.auc - one.auc) < 0.002 and approx.scored == 700


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1, 0.0, 0.5), (1, 1.0, 0.7)], "y int, eta double, p double")
    assert evaluation.binary_metrics(df, "y", "eta", "p").first().auc is None


def test_calibration_bins_match_brute_force(spark):
    rng = np.random.default_rng(9)
    p = np.concatenate([rng.random(500), [0.0, 1.0, 0.1, 0.9999]])
    y = (rng.random(len(p)) < p).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)] + [(1, None)], "y int, p double")
    got = {r.bin: r for r in evaluation.calibration_bins(df, "y", "p").collect()}
    b = np.minimum(np.floor(p * 10).astype(int) + 1, 10)
    for k in range(1, 11):
        sel = b == k
        if not sel.any():
            assert k not in got
            continue
        r = got[k]
        assert r.rows == sel.sum() and r.positives == y[sel].sum()
        assert r.mean_probability == pytest.approx(p[sel].mean()) and r.observed_rate == pytest.approx(y[sel].mean())
        assert (r.p_low, r.p_high) == pytest.approx(((k - 1) / 10, k / 10))


def test_evaluate_models_chunks_agree(spark):
    from eventrisk.functions.scoring import Model, Term
    rng = np.random.default_rng(4)
    rows = [(float(rng.normal(40, 10)), int(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "rh_min double, hasfire int")
    models = [Model(id=i, intercept=0.1 * i, terms=(Term("rh_min", 40.0, 10.0, -0.2 * i),)) for i in range(1, 6)]
    one = {r.model_id: tuple(r) for r in evaluation.evaluate_models(df, models).collect()}
    two = {r.model_id: tuple(r) for r in evaluation.evaluate_models(df, models, models_per_pass=2).collect()}
    assert set(one) == set(range(1, 6))
    for k in one:
        assert one[k][:2] == two[k][:2] and one[k][4:] == two[k][4:]
        assert one[k][2] == pytest.approx(two[k][2]) and one[k][3] == pytest.approx(two[k][3])


@pytest.mark.parametrize("spread", [1e-9, 1e-3, 1.0])
def test_approximate_auc_of_scores_close_together(spark, spread):
    """Scores may share a narrow range, positives may be few, and one score may be held by half of all rows."""
    rng = np.random.default_rng(11)
    y = (rng.random(20_000) < 0.02).astype(int)
    p = 0.3 + spread * (rng.random(20_000) + 0.3 * y) / 2
    p[rng.random(20_000) < 0.5] = 0.3 + spread / 3
    df = spark.createDataFrame([(int(a), float(b), float(b)) for a, b in zip(y, p)], "y int, eta double, p double")
    exact, approx = evaluation.binary_metrics(df, "y", "eta", "p").first(), evaluation.approx_auc(df, "y", "p").first()
    assert abs(exact.auc - approx.auc) <= 0.002 and approx.scored == 20_000 and approx.positives == y.sum()
    assert evaluation.approx_auc(df.limit(0), "y", "p").first().scored == 0


def test_apart_scores_in_one_narrow_range(spark):
    df = spark.createDataFrame([(int(i >= 500), 0.5 + i * 1e-12) for i in range(1000)], "y int, p double")
    assert evaluation.approx_auc(df, "y", "p").first().auc > 0.998
