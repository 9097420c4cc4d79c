"""Readers of the producers' CSV deliveries: a round trip through headed CSV files."""

import os
import tempfile

from martwise.sources.tables import read_customer_master_csv, read_feed_csv, read_product_master_csv


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_deliveries_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    # All rows are made up for the test, including the dirty cells.
    _write(f"{root}/customers", "customer_master_data.csv",
           ",Customer_ID,Gender,Age,Occupation,City_Category,Stay_In_Current_City_Years,Marital_Status\n"
           "0,101,F,18-25,4,A,1,0\n1,102,M,26-35,7,B,4+,1\n2,x,M,55+,9,C,2,2\n")
    _write(f"{root}/products", "product_master_data.csv",
           ",Product_ID,Product_Category,price$,storeID,supplierID,storeName,supplierName\n"
           '0,P00000942,Grocery,10.00,1,7,North,Acme\n1,P00001042,Grocery,2.50,1,8,"North, Annex",O\'Neil Foods\n')
    _write(f"{root}/feed", "transactional_data.csv",
           ",orderID,Customer_ID,Product_ID,quantity,date\n"
           "0,1,101,P00000942,1,2020-01-06\n1,2,102,P00000942, 2,17/03/2020\n")
    c = {r["row_idx"]: r for r in read_customer_master_csv(spark, f"{root}/customers").collect()}
    assert c[0]["customer_id"] == 101 and c[0]["gender"] == "F" and c[0]["marital_status"] == 0
    assert c[1]["stay_in_current_city_years"] == "4+" and c[2]["customer_id"] is None
    assert c[2]["marital_status"] == 2 and c[0]["file_name"].endswith("customer_master_data.csv")
    p = {r["row_idx"]: r for r in read_product_master_csv(spark, f"{root}/products").collect()}
    assert p[1]["store_name"] == "North, Annex" and p[1]["supplier_name"] == "O'Neil Foods"
    assert str(p[0]["price"]) == "10.00" and p[0]["store_id"] == 1
    f = {r["row_idx"]: r for r in read_feed_csv(spark, f"{root}/feed").collect()}
    assert f[1]["quantity"] == " 2" and f[1]["order_date"] == "17/03/2020" and f[0]["order_id"] == 1
    assert f[0]["landed_at"] is not None
