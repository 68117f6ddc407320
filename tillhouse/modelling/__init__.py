"""Transform validated invoice lines into star schema rows and track the changes made by merging them."""
