"""Reference implementations of crew grouping (set merging) and slot assignment (greedy matching over all pairs)."""

from __future__ import annotations

from collections.abc import Iterator

from tests.models import values as v


def crew_groups(tables: dict) -> Iterator[dict]:
    filled_slots = [
        row
        for row in tables["crime_rows"]
        if row["slots_user_id"] is not None and row["id"] != 0
    ]
    groups = []
    for rows in v.group_by_key(filled_slots, "faction_id", "id").values():
        crew = {row["slots_user_id"] for row in rows}
        merged = crew.union(*(group for group in groups if group & crew))
        groups = [group for group in groups if not group & crew] + [merged]
    for group in groups:
        faction_ids = {
            row["faction_id"] for row in filled_slots if row["slots_user_id"] in group
        }
        for member_id in group:
            yield {
                "member_id": member_id,
                "group_id": min(group),
                "group_size": len(group),
                "group_factions": len(faction_ids),
            }


def slot_assignment(tables: dict) -> Iterator[dict]:
    members_by_faction = v.group_by_key(tables["faction_members"], "faction_id")
    for faction_key, rows in v.group_by_key(tables["crime_rows"], "faction_id").items():
        vacant_slots = [
            row
            for row in rows
            if row["status"] == "Recruiting"
            and row["slots_user_id"] is None
            and row["slots_position"]
        ]
        difficulty_by_slot = {
            slot: max(row["difficulty"] for row in slot_rows)
            for slot, slot_rows in v.group_by_key(
                vacant_slots, "id", "slots_position"
            ).items()
        }
        successful_rows = [
            row
            for row in rows
            if row["status"] == "Successful"
            and row["slots_crime_pass_rate"] is not None
        ]
        successes_by_member = v.group_by_key(successful_rows, "slots_user_id")
        candidate_pairs = []
        for member_key, member_rows in v.group_by_key(
            members_by_faction.get(faction_key, []), "id"
        ).items():
            for slot, difficulty in difficulty_by_slot.items():
                pass_rates = [
                    row["slots_crime_pass_rate"]
                    for row in successes_by_member.get(member_key, [])
                    if row["difficulty"] >= difficulty
                ]
                if max(pass_rates, default=0) >= 80 and not any(
                    row["is_in_oc"] for row in member_rows
                ):
                    candidate_pairs.append(
                        (-difficulty, -max(pass_rates), slot, *member_key)
                    )
        assignments, assigned_member_ids = {}, set()
        for _, negated_score, slot, member_id in sorted(candidate_pairs):
            if slot not in assignments and member_id not in assigned_member_ids:
                assignments[slot] = {"member_id": member_id, "score": -negated_score}
                assigned_member_ids.add(member_id)
        for slot, difficulty in difficulty_by_slot.items():
            slot_fields = {
                "faction_id": faction_key[0],
                "crime_id": slot[0],
                "position": slot[1],
                "difficulty": difficulty,
            }
            yield slot_fields | assignments.get(
                slot, {"member_id": None, "score": None}
            )


MODELS = {"crew_groups": crew_groups, "slot_assignment": slot_assignment}
