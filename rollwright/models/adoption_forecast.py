"""Forecast whether and when each project's current release will reach a majority of its hosts.

A feed offers only its latest release, so a release gains hosts only until the next one replaces it. Adoption and
replacement both follow a proportional-hazards model: each daily rate is a fleet-wide baseline for the release's age,
multiplied by a per-project factor. The factor starts at 1 and converges to the project's own history as data
accumulates. A release contributes training data only on days when it is current.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame

from rollwright.functions.sql import compute_once, exprs
from rollwright.functions.times import day
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize

MAJORITY_SHARE = 0.5
# Minimum probability of reaching the goal before replacement for a date to be forecast.
PROBABILITY_THRESHOLD = 0.5
# Ages share a rate in bands that double in length: day 0, days 1 to 2, days 3 to 6 and so on. The last is unbounded.
N_AGE_BANDS = 8
# Prior strength in pseudo-events. Shrinks a project towards the fleet average, and a band towards the previous band.
PRIOR_EVENTS = 5.0
# The daily rate assumed before any observations.
PRIOR_RATE = 0.02

# Five equally likely z-scores for a project's adoption speed. The outer two bound the central 80 percent interval.
_Z_SCORES = [NormalDist().inv_cdf(quantile) for quantile in (0.9, 0.7, 0.5, 0.3, 0.1)]


def forecast_adoption(
    accepted: DataFrame, adoption: DataFrame, goal: float = MAJORITY_SHARE
) -> DataFrame:
    """Return one row per project with a current release: its status and ``chance`` to exceed ``goal`` while current.

    Rates are fitted on the ``accepted`` feed responses and the daily ``adoption``. ``status`` is ``reached``, with the
    actual date; ``expected``, with a date and an interval for the uncertainty in adoption speed; ``replaced_first``,
    without a date, if the next release is likely to come sooner; or ``no_hosts``. ``next_release_on`` is the median
    replacement date, and ``share_in_a_week`` accounts for possible replacement within the week.
    """
    curves = materialize(
        _build_adoption_curves(_current_releases(accepted, adoption), adoption)
    )
    adoption_rates = _rates_by_band(curves.where("NOT is_latest"), "moved", "waiting")
    replacement_rates = _rates_by_band(curves, "replaced", "at_risk")
    project_stats = curves.groupBy("project").agg(
        *exprs(
            "max(if(is_latest, struct(age, day, release_version, released_on, n_project, share), NULL)) AS now",
            f"min(if(is_latest AND share > {goal}, day, NULL)) AS reached_on",
            "count_if(age = 0 AND NOT is_latest) AS n_earlier_releases",
            f"{PRIOR_EVENTS}D + greatest(sum(moved), 0) AS evidence",
            f"{PRIOR_EVENTS}D + sum(waiting * {_rate_at_age(adoption_rates, 'age')}) AS par",
            f"({PRIOR_EVENTS}D + sum(replaced)) / ({PRIOR_EVENTS}D + sum(at_risk * {_rate_at_age(replacement_rates, 'age')})) AS pace",
        )
    )

    def build_survival_expr(days: str) -> str:
        return f"exp(-pace * {_cumulative_hazard(replacement_rates, 'now.age - 1', f'now.age + {days} - 1')})"

    required_hazard = f"coalesce(ln((1 - now.share) / (1 - {goal})), 0) / evidence * par / exp(score / sqrt(evidence))"
    z_scores = f"array({', '.join(f'{z_score:e}' for z_score in _Z_SCORES)})"
    hazard_reducer = f"(total, days) -> total + {build_survival_expr('days')} * {_rate_at_age(adoption_rates, 'now.age + days')}"
    forecasts = compute_once(
        project_stats,
        waits=f"transform(transform({z_scores}, score -> {required_hazard}), needed -> {_days_to_reach_hazard(adoption_rates, 'now.age', 'needed')})",
        in_a_week=f"aggregate(sequence(1, 7), 0D, {hazard_reducer}) * evidence / par",
        half_life=_days_to_reach_hazard(
            replacement_rates, "now.age - 1", "ln(2) / pace"
        ),
    )
    mean_survival = f"aggregate(waits, 0D, (total, days) -> total + {build_survival_expr('days')}) / size(waits)"
    goal_probability = f"CASE WHEN now.share > {goal} THEN 1D WHEN now.n_project > 0 THEN {mean_survival} END"

    def build_goal_date_expr(days_to_goal: str) -> str:
        return f"CASE WHEN now.share > {goal} THEN reached_on WHEN chance >= {PROBABILITY_THRESHOLD} THEN {_date_after_days(days_to_goal)} END"

    return compute_once(forecasts, chance=goal_probability).selectExpr(
        "project",
        "now.release_version",
        "now.released_on",
        "now.day AS as_of",
        "now.n_project AS n_hosts",
        "now.share",
        "if(now.n_project > 0, 1 - (1 - now.share) * exp(-in_a_week), NULL) AS share_in_a_week",
        "chance",
        f"{build_goal_date_expr('waits[2]')} AS expected_on",
        f"{build_goal_date_expr('waits[0]')} AS earliest_on",
        f"{build_goal_date_expr('waits[4]')} AS latest_on",
        f"{_date_after_days('half_life')} AS next_release_on",
        f"""CASE
            WHEN now.n_project = 0 THEN 'no_hosts'
            WHEN now.share > {goal} THEN 'reached'
            WHEN chance >= {PROBABILITY_THRESHOLD} THEN 'expected'
            ELSE 'replaced_first'
        END AS status""",
        "evidence / par AS speed",
        "n_earlier_releases",
    )


def _current_releases(accepted: DataFrame, adoption: DataFrame) -> DataFrame:
    """Return the current release at the end of each day, with its ``age``. Windows run over one row per day."""
    daily = (
        accepted.selectExpr("*", f"{day('fetched_at')} AS named_on")
        .groupBy("project", "named_on")
        .agg(
            *exprs(
                "max_by(release_version, struct(fetched_at, response_id)) AS release_version"
            )
        )
        .withColumn("as_of", adoption.selectExpr("max(day)").scalar())
    )
    spans = daily.selectExpr(
        "*",
        "lead(named_on) OVER (PARTITION BY project ORDER BY named_on) AS named_next",
        "min(named_on) OVER (PARTITION BY project) AS watched_since",
        "max_by(release_version, named_on) OVER (PARTITION BY project) = release_version AS is_latest",
        "min(named_on) OVER (PARTITION BY project, release_version) AS released_on",
        "max(named_on) OVER (PARTITION BY project, release_version) = named_on AS is_last_mention",
    )
    days_to_fill = (
        "greatest(datediff(coalesce(date_sub(named_next, 1), as_of), named_on), 0)"
    )
    return spans.selectExpr(
        "*", f"explode(sequence(0, {days_to_fill})) AS later"
    ).selectExpr(
        "*",
        "date_add(named_on, later) AS current_on",
        "datediff(current_on, released_on) AS age",
    )


def _build_adoption_curves(
    current_releases: DataFrame, adoption: DataFrame
) -> DataFrame:
    """Add each release's daily share and the number of hosts yet to upgrade (``waiting``) or upgrading (``moved``).

    A release is ``replaced`` on the last day it is ever current, so an intervening stale response does not count.
    Days after the last report contribute no observations, nor does a release of unknown age that predates tracking.
    """
    day_window = "OVER (PARTITION BY project, version ORDER BY day)"
    shares = adoption.selectExpr(
        "project",
        "version AS release_version",
        "day",
        "share",
        f"if(lag(day) {day_window} = date_sub(day, 1), lag(share) {day_window}, 0) AS share_before",
    )
    host_counts = adoption.groupBy("project", "day").agg(
        *exprs("sum(n_hosts) AS n_project")
    )
    release_days = current_releases.selectExpr("*", "least(current_on, as_of) AS day")
    # Force a sort-merge join: curves are hundreds of times larger in memory than on disk, so auto-broadcast is unsafe.
    with_shares = release_days.join(
        shares.hint("merge"), ["project", "release_version", "day"], "left"
    )
    with_host_counts = skew_safe_join(
        with_shares, host_counts.hint("merge"), "project", "day"
    )
    return with_host_counts.fillna(
        0, ["share", "share_before", "n_project"]
    ).selectExpr(
        "*",
        "if(released_on > watched_since AND current_on = day, n_project, 0) AS n_watched",
        "n_watched * (1 - (share + share_before) / 2) AS waiting",
        "n_watched * (share - share_before) AS moved",
        "double(released_on > watched_since) AS at_risk",
        "if(is_last_mention AND date_add(current_on, 1) = named_next, at_risk, 0) AS replaced",
    )


def _rates_by_band(
    curves: DataFrame, events_col: str, exposure_col: str
) -> list[float]:
    """Estimate the daily event rate per age band, shrinking sparse bands towards the previous band's rate."""
    by_band = curves.selectExpr(
        f"{_age_band('age')} AS band", events_col, exposure_col
    ).groupBy("band")
    totals_by_band = {
        band: totals
        for band, *totals in by_band.sum(events_col, exposure_col).collect()
    }
    rates = [PRIOR_RATE]
    for band in range(N_AGE_BANDS):
        n_events, n_exposed = totals_by_band.get(band, (0.0, 0.0))
        rates.append(
            (max(n_events, 0.0) + PRIOR_EVENTS) / (n_exposed + PRIOR_EVENTS / rates[-1])
        )
    return rates[1:]


def _date_after_days(days: str) -> str:
    return f"try_add(now.day, try_cast({days} AS INT))"


def _age_band(age: str) -> str:
    return f"least(length(bin({age} + 1)) - 1, {N_AGE_BANDS - 1})"


def _rate_at_age(rates: list[float], age: str) -> str:
    return f"array({', '.join(f'{rate:e}' for rate in rates)})[{_age_band(age)}]"


def _cumulative_hazard(rates: list[float], from_age: str, to_age: str) -> str:
    """Build SQL that sums the daily rates from ``from_age`` (exclusive) to ``to_age`` (inclusive)."""
    terms = []
    for band, rate in enumerate(rates):
        last_age = (
            to_age
            if band == len(rates) - 1
            else f"least({to_age}, {2 ** (band + 1) - 2})"
        )
        terms.append(
            f"{rate:e} * greatest({last_age} - greatest({from_age}, {2**band - 2}), 0)"
        )
    return f"({' + '.join(terms)})"


def _days_to_reach_hazard(rates: list[float], age: str, target_hazard: str) -> str:
    """Build SQL for the days after ``age`` until the cumulative hazard exceeds ``target_hazard``, solved per band."""
    terms = []
    for band, rate in enumerate(rates):
        start_age = f"greatest({age}, {2**band - 2})"
        days = f"greatest(({target_hazard} - {_cumulative_hazard(rates[: band + 1], age, start_age)}) / {rate:e}, 0)"
        is_last = band == len(rates) - 1
        terms.append(
            days
            if is_last
            else f"least({days}, greatest({2 ** (band + 1) - 2} - {start_age}, 0))"
        )
    return f"(floor({' + '.join(terms)}) + 1)"
