"""Reference implementations of the three models, fitted per series with different algorithms to validate the optimized ones."""

from __future__ import annotations

import itertools

import numpy as np

from demandloom.models import Forest


def reference_additive(months, y, future_months, holidays=(), changepoint_scale=0.05):
    """Forecast from the posterior mode, fitted by iteratively reweighted ridge regression over all coefficients jointly."""
    if np.ptp(y) == 0:
        return np.full(len(future_months), y[0])
    n_obs, scale = len(y), np.abs(y).max()
    dates = np.concatenate([months, future_months]).astype("datetime64[D]")
    days = dates.astype(int)
    time = (days - days[0]) / (days[n_obs - 1] - days[0])

    columns = [np.ones(len(time)), time]
    priors = [5.0, 5.0]
    if days[n_obs - 1] - days[0] >= 730:
        columns += [
            trig_fn(2 * np.pi * order * days / 365.25)
            for order in range(1, 11)
            for trig_fn in (np.sin, np.cos)
        ]
    columns += [
        np.array([day in holidays[name] for day in dates.tolist()]) for name in holidays
    ]
    priors += [10.0] * (len(columns) - 2)
    changepoint_range = int(np.floor(n_obs * 0.8))
    changepoints = (
        np.linspace(0, changepoint_range - 1, min(25, changepoint_range - 1) + 1)
        .round()
        .astype(int)[1:]
    )
    design = np.column_stack(
        columns + [np.maximum(time - time[idx], 0) for idx in changepoints]
    )

    x, target = design[:n_obs], y / scale
    prior_scales = np.concatenate([priors, np.full(len(changepoints), 0.1)])
    variance = 1.0
    for _ in range(1500):
        x_scaled = x * prior_scales
        weights = prior_scales * np.linalg.solve(
            x_scaled.T @ x_scaled + variance * np.eye(len(prior_scales)),
            x_scaled.T @ target,
        )
        prior_scales[len(priors) :] = np.sqrt(
            changepoint_scale * (np.abs(weights[len(priors) :]) + 1e-9)
        )
        sse = ((target - x @ weights) ** 2).sum()
        variance = max((np.sqrt(n_obs**2 + 16 * sse) - n_obs) / 8, 1e-8)
    return design[n_obs:] @ weights * scale


def difference_series(y):
    return y[13:] - y[12:-1] - y[1:-12] + y[:-13]


def arima_residuals(w, ar, ma, sar, sma):
    """Compute residuals with the textbook recursion. Coefficients may be arrays of candidate values."""
    w, e = [0.0] * 13 + list(w), [0.0 * ar] * 13
    for t in range(13, len(w)):
        ma_term = ma * e[t - 1] + sma * e[t - 12] + ma * sma * e[t - 13]
        e.append(
            w[t] - ar * w[t - 1] - sar * w[t - 12] + ar * sar * w[t - 13] - ma_term
        )
    return np.array(e[13:])


def fit_arima_by_grid_search(w, active_mask=(True,) * 4, limit=0.98):
    """Minimize the sum of squared residuals with a coarse-to-fine grid search over all coefficients.

    A series that starts late leaves some coefficients unidentified, so ties are broken by the smallest norm.
    """
    best_coefs, radius, n_points = np.zeros(4), min(limit, 1.6), 9
    for _ in range(22):
        axes = [
            np.linspace(-radius, radius, n_points) + center if is_active else [0.0]
            for center, is_active in zip(best_coefs, active_mask)
        ]
        grid = np.clip(list(itertools.product(*axes)), -limit, limit)
        sse = (arima_residuals(w, *grid.T) ** 2).sum(axis=0)
        best_coefs, radius, n_points = (
            grid[(sse * (1 + 1e-7 * (grid**2).sum(axis=1))).argmin()],
            radius * 0.65,
            3,
        )
    return best_coefs, sse.min()


def reference_sarima(months, y, future_months):
    y_by_month = dict(zip(months.astype(int), y))
    y = [
        y_by_month.get(month, 0.0)
        for month in range(min(y_by_month), max(y_by_month) + 1)
    ]
    if len(y) < 14:
        raise ValueError("too short")
    w = difference_series(np.array(y))
    (ar, ma, sar, sma), _ = fit_arima_by_grid_search(w)
    w, e = [0.0] * 13 + list(w), [0.0] * 13 + list(arima_residuals(w, ar, ma, sar, sma))
    for _ in future_months:
        w.append(
            ar * w[-1]
            + sar * w[-12]
            - ar * sar * w[-13]
            + ma * e[-1]
            + sma * e[-12]
            + ma * sma * e[-13]
        )
        e.append(0.0)
        y.append(w[-1] + y[-1] + y[-12] - y[-13])
    return np.array(y[-len(future_months) :])


def arima_log_density(y, ar, ma, sar, sma, variance=None):
    """Return the log density from the 28th month on and the 12-month forecast. ``variance`` defaults to its MLE."""
    w, y = list(difference_series(y)), list(y)
    u = np.array(
        [
            w[t] - ar * w[t - 1] - sar * w[t - 12] + ar * sar * w[t - 13]
            for t in range(14, len(w))
        ]
    )
    n_obs = len(u)
    ma_weights = {0: 1, 1: ma, 12: sma, 13: ma * sma}
    ma_matrix = sum(
        weight * np.eye(n_obs + 12, n_obs + 25, 13 - lag)
        for lag, weight in ma_weights.items()
    )
    covariance = ma_matrix @ ma_matrix[:n_obs].T
    cov_inv_u = np.linalg.solve(covariance[:n_obs], u)
    variance = variance or u @ cov_inv_u / n_obs
    for ma_term in covariance[n_obs:] @ cov_inv_u:
        w.append(ma_term + ar * w[-1] + sar * w[-12] - ar * sar * w[-13])
        y.append(w[-1] + y[-1] + y[-12] - y[-13])
    return (
        -(
            np.linalg.slogdet(2 * np.pi * variance * covariance[:n_obs])[1]
            + u @ cov_inv_u / variance
        )
        / 2,
        y[-12:],
    )


def maximize_arima_log_density(y, initial_points):
    """Return the highest log density found by an unconstrained compass search from each initial point."""

    def run_compass_search(point):
        best_score, step_size = arima_log_density(y, *point)[0], 0.4
        while step_size > 0.01 and best_score < 1e3:
            candidates = [
                point + sign * step_size * axis
                for axis in np.eye(4)
                for sign in (1, -1)
            ]
            scores = [arima_log_density(y, *candidate)[0] for candidate in candidates]
            if max(scores) > best_score + 1e-3:
                point, best_score = candidates[np.argmax(scores)], max(scores)
            else:
                step_size /= 2
        return best_score

    return max(map(run_compass_search, initial_points))


def reference_forest(months, y, future_months, model=Forest()):
    """Forecast with textbook regression trees on a feature matrix, reusing the model's bootstrap samples."""

    def build_features(dates):
        epoch_months = dates.astype(int)
        return np.column_stack(
            [
                epoch_months // 12 + 1970,
                epoch_months % 12 + 1,
                epoch_months % 12 // 3 + 1,
            ]
        )

    def predict(x, y, x_test, remaining_depth, feature_order):
        best_split = None
        for feature in feature_order if remaining_depth and len(x_test) else ():
            values = np.unique(x[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = x[:, feature] <= threshold
                gain = (
                    left.sum() * (~left).sum() * (y[left].mean() - y[~left].mean()) ** 2
                )
                if gain > (best_split[0] * (1 + 1e-10) if best_split else 1e-18):
                    best_split = gain, left, x_test[:, feature] <= threshold
        result = np.full(len(x_test), y.mean())
        for train_mask, test_mask in (
            ((best_split[1], best_split[2]), (~best_split[1], ~best_split[2]))
            if best_split
            else ()
        ):
            result[test_mask] = predict(
                x[train_mask],
                y[train_mask],
                x_test[test_mask],
                remaining_depth - 1,
                feature_order,
            )
        return result

    x = build_features(months)
    tree_predictions = [
        predict(
            x.repeat(sample_counts, axis=0),
            y.repeat(sample_counts),
            build_features(future_months),
            model.max_depth,
            np.argsort(-feature_ranks),
        )
        for sample_counts, feature_ranks in zip(*model.draws(len(y)))
    ]
    return np.mean(tree_predictions, axis=0)


def reference_ensemble(months, y, holidays, horizon=12):
    """Return the mean of the three models' predictions, each clipped at zero, and the number of failed models.

    Uses the library's forest, which is tested separately, so that sampling noise cannot mask an error.
    """
    future_months = months[-1] + np.arange(1, horizon + 1)
    predictions = [Forest().forecast(months, y[None], future_months)[0]]
    if len(y) >= 2:
        predictions.append(reference_additive(months, y, future_months, holidays))
    if months[-1] - months[0] >= 13:
        predictions.append(reference_sarima(months, y, future_months))
    return np.maximum(predictions, 0).sum(axis=0) / 3, 3 - len(predictions)
