"""Preset search parameters, user id and cutoff dates for the named queries."""

import datetime

from venuerec.jobs.index import Vicinity
from venuerec.jobs.nearby import RESTAURANT_CATEGORY
from venuerec.jobs.search import Search

SEARCH = Search(food="Indian", city="Quenmora", state="QZ")
USER_ID = "u7RegularDinerQx2LpA0w"
RESTAURANTS_NEARBY = Vicinity(category=RESTAURANT_CATEGORY)

SECOND_DICTIONARY_RUN_FROM = datetime.date(2015, 1, 1)
SECOND_TIP_LOAD_FROM = datetime.date(2016, 1, 1)
NEW_USERS_FROM = datetime.date(2016, 1, 1)
HELD_OUT_FROM = datetime.date(2016, 7, 1)
