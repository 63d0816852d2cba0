"""roomflow: Spark jobs for a rental-listing service.

Ingests two listing feeds and an estate-agent register, enriches listings
with nearby facilities, syncs daily snapshots into sold / unsold labels,
merges and de-duplicates the feeds, builds dashboard tables, ranks listings
for a renter and trains a random-forest model of whether a listing is taken.
"""

__version__ = "0.1.0"
