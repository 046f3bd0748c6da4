"""A tiny raw landing folder with hand-worked expected results.

All names, companies and orders here are made up for the tests.
"""

import datetime as dt

SCHEMAS = {
    "categories": "category_id long, category_name string, description string, picture string, uploaded_at timestamp_ntz",
    "shippers": "shipper_id long, company_name string, phone string, uploaded_at timestamp_ntz",
    "employees": ("employee_id long, last_name string, first_name string, title string, title_of_courtesy string, "
                  "birth_date timestamp_ntz, hire_date timestamp_ntz, address string, city string, region string, "
                  "postal_code string, country string, home_phone string, extension long, photo string, notes string, "
                  "reports_to string, photo_path string, uploaded_at timestamp_ntz"),
    "customers": ("customer_id string, company_name string, contact_name string, contact_title string, address string, "
                  "city string, region string, postal_code string, country string, phone string, fax string, "
                  "uploaded_at timestamp_ntz"),
    "products": ("product_id long, product_name string, category_id long, quantity_per_unit string, unit_price double, "
                 "units_in_stock long, units_on_order long, reorder_level long, discontinued long, uploaded_at timestamp_ntz"),
    "order_headers": ("order_id long, customer_id string, employee_id long, order_date timestamp_ntz, "
                      "required_date timestamp_ntz, shipped_date timestamp_ntz, ship_via long, freight double, "
                      "ship_name string, ship_address string, ship_city string, ship_region string, "
                      "ship_postal_code string, ship_country string, uploaded_at timestamp_ntz"),
    "order_details": "order_id long, product_id long, unit_price double, quantity long, discount double, uploaded_at timestamp_ntz",
}

LOAD = dt.datetime(1997, 4, 7, 2, 0, 0)


def d(y, m, day):
    return dt.datetime(y, m, day)


def customer(cid, country):
    return (cid, f"Firma {cid}", f"Kontakt {cid}", "Owner", f"Straße {cid}", "München", None, "01234", country,
            "030-0074321", None, LOAD)


def order(oid, cid, when, country):
    return (oid, cid, 1, when, when + dt.timedelta(days=28), when + dt.timedelta(days=3), 1, 5.0,
            f"Firma {cid}", f"Straße {cid}", "München", None, "01234", country, LOAD)


ROWS = {
    "categories": [(1, "Drinks", "Things to drink", "0x4142", LOAD)],
    "shippers": [(1, "Speedy Süd", "(503) 555-9831", LOAD)],
    "employees": [(1, "Müller", "Jörg", "Rep", "Mr.", d(1960, 5, 1), d(1992, 1, 1), "Weg 1", "Köln", None, "50667",
                   "UK", "(71) 555-4848", 5, "0x00", "notes", None, "x.bmp", LOAD)],
    "customers": [customer("A", "Germany"), customer("B", "Germany"), customer("C", "France"), customer("D", "France")],
    "products": [(1, "Kaffee", 1, "1 kg", 10.0, 5, 0, 10, 0, LOAD), (2, "Tee", 1, "100 g", 1.15, 50, 0, 10, 0, LOAD)],
    "order_headers": [order(1, "A", d(1997, 1, 20), "Germany"), order(2, "A", d(1997, 1, 20), "Germany"),
                      order(3, "A", d(1997, 3, 5), "Germany"), order(4, "B", d(1997, 1, 25), "Germany"),
                      order(5, "C", d(1997, 3, 10), "France"), order(6, "B", d(1996, 12, 1), "Germany")],
    "order_details": [(1, 1, 8.0, 2, 0.0, LOAD), (1, 2, 1.15, 3, 0.5, LOAD), (2, 1, 10.0, 1, 0.0, LOAD),
                      (3, 1, 10.0, 5, 0.1, LOAD), (4, 2, 1.0, 10, 0.0, LOAD), (5, 1, 10.0, 3, 0.25, LOAD)],
}


def write_raw(spark, folder, rows=ROWS):
    for table, schema in SCHEMAS.items():
        spark.createDataFrame(rows[table], schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
