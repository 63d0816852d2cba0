"""Vocabularies, radii and fixed parameters of the rental-listing pipeline.

Every value here is data the pipeline must agree on with the listing feeds
and the dashboards, so each list is written out in its natural order.
"""

from __future__ import annotations

from datetime import date

# Feed names as stored in the `platform` column: feed A, feed B.
PLATFORM_FEED_A = "직방"
PLATFORM_FEED_B = "다방"

# Facility kinds with their search radius in metres.
FACILITY_RADII_M = {
    "market": 1712,
    "store": 629,
    "subway": 1058,
    "restaurant": 500,
    "cafe": 987,
    "hospital": 946,
}

# Column order of the six facility kinds in listing tables.
FACILITY_KINDS = ("subway", "store", "cafe", "market", "restaurant", "hospital")

# Mean Earth radius used by the haversine distance, in metres.
EARTH_RADIUS_M = 6_371_000.0

# Seoul's 25 districts in match order; an address gets the first one it contains.
DISTRICTS = (
    "강남구", "강동구", "강북구", "강서구", "관악구", "광진구", "구로구", "금천구",
    "노원구", "도봉구", "동대문구", "동작구", "마포구", "서대문구", "서초구", "성동구",
    "성북구", "송파구", "양천구", "영등포구", "용산구", "은평구", "종로구", "중구", "중랑구",
)
# District label for an address that names none of the districts.
OTHER = "기타"

# Feed-A compass codes and their Korean direction names.
DIRECTION_KO = {
    "N": "북", "S": "남", "E": "동", "W": "서",
    "SE": "남동", "SW": "남서", "NE": "북동", "NW": "북서",
}
# The eight valid Korean direction names of a merged listing.
DIRECTIONS_KO = ("북", "남", "동", "서", "남동", "남서", "북동", "북서")

# Room types accepted from feed A.
ACCEPTED_ROOM_TYPES = ("원룸", "분리형원룸", "오픈형원룸", "투룸", "복층형원룸")

# Feed-A service type to the path part of its share link.
SERVICE_TYPE_PATH = {"원룸": "oneroom", "빌라": "villa", "오피스텔": "officetel"}

# Link formats of both feeds and the thumbnail size suffix of feed A.
FEED_A_LINK_PREFIX = "https://rooms-a.example.net/share/"
FEED_A_IMAGE_SUFFIX = "?w=400&h=300&q=70&a=1"
FEED_B_LINK_PREFIX = "https://rooms-b.example.net/room/"

# Floor levels of the status model: low, middle, high, rooftop, semi-basement.
FLOOR_LEVELS = ("저", "중", "고", "옥탑", "반지하")

# Certificate statuses of the agent dashboard: uncertified, certified.
UNCERTIFIED = "미인증"
CERTIFIED = "인증"
# Register agent codes that denote licensed agent kinds.
LICENSED_AGENT_CODES = (2, 3)

# Days without an update after which a live listing is labelled unsold.
STALE_DAYS = 31

# Label values of the status model: 0 = taken (sold), 1 = still listed.
SOLD = 0
UNSOLD = 1

# Run day of the bundled tables.
RUN_DATE = date(2027, 1, 5)

# Seed of every sampled or randomised step.
SEED = 42

# The 30 listing columns shared by both feeds, the merged table and serving.
LISTING_COLUMNS = (
    "room_id", "platform", "service_type", "title", "floor", "area", "deposit", "rent",
    "maintenance_fee", "address", "latitude", "longitude", "direction",
    "registration_number", "agency_name", "agent_name",
    "subway_count", "nearest_subway_distance", "store_count", "nearest_store_distance",
    "cafe_count", "nearest_cafe_distance", "market_count", "nearest_market_distance",
    "restaurant_count", "nearest_restaurant_distance", "hospital_count",
    "nearest_hospital_distance", "property_link", "image_link",
)
# Feed A stores three more columns after the listing columns.
FEED_A_COLUMNS = LISTING_COLUMNS + ("room_type", "description", "update_at")

COUNT_COLUMNS = tuple(f"{k}_count" for k in FACILITY_KINDS)
FACILITY_COLUMNS = tuple(
    c for k in FACILITY_KINDS for c in (f"{k}_count", f"nearest_{k}_distance")
)
# A fresh feed-A fetch: the stored columns without the 12 facility columns.
FRESH_COLUMNS = tuple(c for c in FEED_A_COLUMNS if c not in FACILITY_COLUMNS)

# Columns of a label event.
LABEL_COLUMNS = (
    "room_id", "floor", "area", "deposit", "rent", "maintenance_fee", "address",
    "direction",
) + COUNT_COLUMNS + ("status",)

# Merge de-duplication key: listings equal on all five raw values are one.
DEDUP_KEYS = ("address", "floor", "deposit", "rent", "maintenance_fee")
