"""Default feed registry. To add a feed, pass an extended tuple to ``dispatch``."""

from pollhouse.feeds.crimes import CRIMES, PAGED_CRIMES
from pollhouse.feeds.factions import FACTION_BASIC, FACTION_CURRENCY
from pollhouse.feeds.items import ITEMS
from pollhouse.feeds.legacy_crimes import LEGACY_CRIMES
from pollhouse.feeds.members import KEYED_MEMBERS, MEMBERS
from pollhouse.feeds.prices import PRICES
from pollhouse.feeds.users import USERS

FEEDS = (
    CRIMES,
    PAGED_CRIMES,
    LEGACY_CRIMES,
    MEMBERS,
    KEYED_MEMBERS,
    ITEMS,
    FACTION_BASIC,
    FACTION_CURRENCY,
    PRICES,
    USERS,
)
