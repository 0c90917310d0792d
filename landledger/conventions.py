"""Constants and column groups shared across the library."""

SRID = 4674
MAX_PIECE_POINTS = 256
PERIOD_END_MONTH, PERIOD_END_DAY = 7, 31

# Intersections up to this area (square degrees) are rounding noise and are treated as touching.
MIN_OVERLAP_DEG2 = 1e-12

# Zone layer codes (id_loi).
STATES = 1
DISTRICTS = 2
RESERVES = 3
TERRITORIES = 4

# Polygons are loaded and replaced in units of one biome and map year.
UNIT_KEY = ["biome", "map_year"]
SOURCE_KEY = ["biome", "uid"]
TOTAL_KEY = ["id_period", "id_data_loi_loinames", "id_data_class"]
FACT_KEY = [*TOTAL_KEY, "gid_polygon"]
BBOX_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]
FOOTPRINT = ["geom", "area_deg2", *BBOX_COLUMNS]
