SELECT * FROM shop_user
