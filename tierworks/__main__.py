from tierworks.cli import main

main()
