"""Interaction features that combine a road's lane count with its other attributes."""

from __future__ import annotations

from pyspark.sql import Column


def road_scores(
    lanes: Column, large_vehicles: Column, landmarks: Column
) -> dict[str, Column]:
    """Derive capacity, landmark interaction and complexity from lanes and two 0/1 flags; null if lanes is null."""
    lanes = lanes.cast("bigint")
    return {
        "road_capacity": lanes * (1 + large_vehicles),
        "landmark_lane_interaction": lanes * landmarks,
        "road_complexity": lanes + large_vehicles + landmarks,
    }


def road_type_lanes(road_type_code: Column, lanes: Column) -> Column:
    """Return a composite code that orders roads by type, then by lane count."""
    return road_type_code * 10 + lanes
