"""Candidate scoring for who-to-follow recommendations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weights:
    """Feature weights for the recommendation score.

    ``friend`` must be non-positive and all other weights non-negative. These constraints let
    the recommender find the exact top-k candidates without scoring every pair.
    """

    online: int = 30
    interaction: int = 30
    same_location: int = 20
    same_org: int = 10
    common_tag: int = 20
    friend: int = -10000

    def __post_init__(self) -> None:
        bonus_weights = (
            self.online,
            self.interaction,
            self.same_location,
            self.same_org,
            self.common_tag,
        )
        if min(bonus_weights) < 0 or self.friend > 0:
            raise ValueError(
                f"friend must be at most 0 and all other weights at least 0: {self}"
            )

    def per_trait(self) -> dict[str, int]:
        """Return the weights of the shared-trait features, keyed by column name."""
        return {
            "same_location": self.same_location,
            "same_org": self.same_org,
            "common_tags": self.common_tag,
        }

    def profile_score(self) -> Column:
        """Return the static part of the score: shared traits plus the friend penalty."""
        trait_scores = (
            F.col(feature) * weight for feature, weight in self.per_trait().items()
        )
        return sum(trait_scores, F.col("is_friend") * self.friend)

    def points(self) -> dict[str, Column]:
        """Return the ``online_points``, ``friend_penalty`` and ``score`` columns."""
        online_points = F.col("is_online") * self.online
        return {
            "online_points": online_points,
            "friend_penalty": F.col("is_friend") * self.friend,
            "score": online_points
            + F.col("interactions") * self.interaction
            + self.profile_score(),
        }
