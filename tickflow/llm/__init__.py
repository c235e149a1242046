"""Operations for preparing text and vectors as training data.

Each module holds one operation as functions from DataFrame to DataFrame;
``queries`` applies them to a folder of tables. Nothing else in the library
imports this package.
"""
