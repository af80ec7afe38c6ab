"""Synthetic audiences with known clusters, and naive reference implementations of model math."""

import random
from itertools import combinations

import numpy as np

from readerbase.sources.store_schema import MODEL_FEATURES, PRIOR_STORE
from tests.support import row

# Distinguishing features of each synthetic cluster, keyed by its expected persona label.
PERSONA_TRAITS = {
    "casual_reader": {},
    "sports_focused": {"ratio_sports": 0.9, "nl_sports_alerts": True},
    "low_engager": {"bounce_rate": 0.9, "days_since_last_visit": 90},
    "celebrity_entertainment": {"ratio_celebrity": 0.6, "ratio_entertainment": 0.3},
    "social_engager": {
        "total_comments": 50,
        "total_likes_given": 80,
        "total_shares": 9,
    },
    "occasional_buyer": {"ratio_shopping": 0.5, "ratio_lifestyle": 0.2},
    "subscription_focused": {"newsletter_count": 5, "open_rate": 0.7},
    "loyalist": {"total_billing_cycles": 40, "has_subscription": True},
    "high_value_shopper": {"conversion_rate": 0.4, "avg_transaction_value": 200},
}
PERSONA_SIZES = dict(zip(PERSONA_TRAITS, (300, 120, 80, 80, 50, 30, 20, 12, 8)))
_LOG_SCALED_FEATURES = {
    "total_sessions",
    "total_pageviews",
    "total_affiliate_clicks",
    "total_comments",
}


def make_clustered_readers():
    """Generate nine compact, highly imbalanced clusters with constant, duplicate and null features.

    User IDs have the form ``<persona>/<index>``.
    """
    rng, readers = random.Random(11), []
    for persona, traits in PERSONA_TRAITS.items():
        for index in range(PERSONA_SIZES[persona]):
            page_depth = round(len(persona) + rng.gauss(0, 0.4), 4)
            base_features = {
                "total_sessions": 9,
                "avg_pages_per_session": page_depth,
                "pageviews_per_session": page_depth,
                "account_age_days": round(PERSONA_SIZES[persona] + rng.gauss(0, 12)),
                "avg_session_duration": round(10 * len(traits) + rng.gauss(0, 1), 2),
                "income_score": None,
            }
            readers.append(
                row(
                    PRIOR_STORE, user_id=f"{persona}/{index}", **base_features, **traits
                )
            )
    return rng.sample(readers, len(readers))


def planted_group(user_id):
    return user_id.partition("/")[0]


def get_eligible_vectors(store_rows):
    """Return the IDs and unstandardized feature vectors of readers with at least five sessions."""
    readers = [reader for reader in store_rows if reader["total_sessions"] >= 5]
    vectors = np.array(
        [[float(r[name] or 0) for name in MODEL_FEATURES] for r in readers]
    )
    log_mask = [name in _LOG_SCALED_FEATURES for name in MODEL_FEATURES]
    vectors[:, log_mask] = np.log(1 + vectors[:, log_mask])
    return [reader["user_id"] for reader in readers], vectors


def compute_z_scores(store_rows):
    user_ids, vectors = get_eligible_vectors(store_rows)
    has_variance = np.ptp(vectors, axis=0) > 0
    return user_ids, (vectors - vectors.mean(axis=0)) / np.where(
        has_variance, vectors.std(axis=0), np.inf
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    )


def cost(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def silhouette(points, labels):
    scores = []
    for label, distances in zip(labels, pairwise_distances(points, points)):
        num_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_peers, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if num_peers and max(a, b) else 0)
    return np.mean(scores)


def reference_adjusted_rand_index(labels_a, labels_b):
    pairs = [
        (a == b, c == d) for (a, c), (b, d) in combinations(zip(labels_a, labels_b), 2)
    ]
    both = pairs.count((True, True))
    neither = pairs.count((False, False))
    only_a = pairs.count((True, False))
    only_b = pairs.count((False, True))
    denominator = (both + only_a) * (only_a + neither) + (both + only_b) * (
        only_b + neither
    )
    return 2 * (both * neither - only_a * only_b) / denominator if denominator else 1.0
