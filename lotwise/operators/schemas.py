"""Declared schemas of the warehouse tables, as Spark DDL strings."""

TABLES = {
    "stocks": "symbol string, description string",
    "customers": ("cust_id bigint, first_name string, last_name string, street_num int, street_name string, "
                  "city string, state string, zip int, phone string"),
    "portfolios": "portfolio_id bigint, cust_id bigint",
    "watchlist": "watchlist_id bigint, symbol string",
    "recommendations": ("rec_id bigint, symbol string, period string, strong_buy int, buy int, hold int, "
                        "sell int, strong_sell int, rec_date timestamp_ntz"),
    "prices": ("price_id bigint, symbol string, last_date timestamp_ntz, open_price float, high_price float, "
               "low_price float, close_price float, volume bigint, dividend float, split int, batch_id bigint"),
    "transactions": ("transaction_id bigint, cust_id bigint, symbol string, action_type string, "
                     "price decimal(10,2), action_date timestamp_ntz, batch_id bigint"),
    "open_lots": ("lot_id bigint, portfolio_id bigint, symbol string, num_shares int, cost decimal(12,2), "
                  "transaction_date timestamp_ntz, buy_batch bigint"),
    "closed_lots": ("lot_id bigint, portfolio_id bigint, symbol string, buy_price decimal(12,2), "
                    "sale_price decimal(12,2), buy_date timestamp_ntz, sell_date timestamp_ntz, buy_batch bigint, "
                    "sell_batch bigint, sell_transaction_id bigint"),
    "date_dim": "date_key int, date date, year int, quarter int, month int, day int, weekday string",
    "customer_dim": ("cust_id bigint, first_name string, last_name string, city string, state string, zip int, "
                     "phone string, in_good_standing boolean"),
    "stock_dim": "symbol string, description string",
    "portfolio_dim": ("portfolio_id bigint, cust_id bigint, first_name string, last_name string, city string, "
                      "state string"),
    "portfolio_value_fact": ("date_key int, portfolio_id bigint, cust_id bigint, symbol string, num_shares int, "
                             "open_price decimal(12,2), current_price decimal(12,2), daily_return decimal(12,2), "
                             "batch_id bigint"),
    "watchlist_fact": ("date_key int, symbol string, open_price decimal(12,2), current_price decimal(12,2), "
                       "daily_return decimal(12,2), batch_id bigint"),
    "portfolio_balance_fact": "portfolio_id bigint, cust_id bigint, balance decimal(12,2)",
    "recommendation_fact": ("portfolio_id bigint, cust_id bigint, date_key int, symbol string, num_ratings int, "
                            "avg_rating double"),
}

# Tables stored in partitions of a batch column, and that column.
PARTITIONED = {"prices": "batch_id", "transactions": "batch_id", "portfolio_value_fact": "batch_id",
               "watchlist_fact": "batch_id", "closed_lots": "sell_batch"}


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names

# The warehouse tables in load order.
WAREHOUSE_TABLES = tuple(TABLES)
