"""Result SQL (DuckDB dialect) for ingestion: each silver table holds the
same bag of rows as the source it was written from."""

from tasador.schemas import SALES_COLUMNS

INGEST_CITY_SALES_SQL = "SELECT " + ", ".join(f'"{n}"' for n, _ in SALES_COLUMNS) + " FROM asset_sales"

INGEST_CITY_POLYGONS_SQL = "SELECT zone_id, zone_name, geometry, city FROM district_zones"

INGEST_CITY_POIS_SQL = "SELECT Region, City_Center, Metro, Castellana, Main_Avenue FROM poi_sets"
